"""Parquet input tables, each located at ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.storage import Location

MAX_BYTES_PER_TRIGGER = 2**40


@dataclass(frozen=True)
class InputTable:
    """A table with an explicit schema, stored as one Parquet file or a directory of them."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES_PER_TRIGGER
    ) -> DataFrame:
        """Stream the table's files as they arrive, up to about ``max_bytes`` per micro-batch."""
        location = Location(spark, f"{data_dir}/{self.name}.parquet")
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_bytes
        )
        if location.exists() and not location.is_folder():
            # The file source rejects a single file unless its path is a glob pattern.
            return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")
        return reader.parquet(location.path)


RAW_ORDERS = InputTable(
    "raw_orders",
    """line_id bigint, order_id string, customer_id string, order_date string, status string,
    ingested_at string, note string, run_date date""",
)
RAW_ITEMS = InputTable(
    "raw_order_items",
    """item_id string, order_id string, product_id string, quantity string, unit_price string,
    ingested_at string, note string, run_date date""",
)
LANDED_FILES = InputTable(
    "landed_files", "file_id bigint, file_name string, header_text string"
)
LANDED_RECORDS = InputTable(
    "landed_records", "record_id bigint, file_id bigint, record_text string"
)
RUN_REQUESTS = InputTable(
    "run_requests", "request_id bigint, run_date string, output_dir string"
)
