"""Output file formats, with full overwrite and overwrite by run date partition."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from daybook.functions.text import named
from daybook.operators.days import collect_dates
from daybook.session import cached, create_empty_df, get_shuffle_partitions
from daybook.sources.storage import Location


@dataclass(frozen=True)
class Format:
    """A Spark data source and its read and write options."""

    source: str
    options: Mapping[str, str | bool] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read ``path`` in ``schema`` column order. Return an empty DataFrame if it is missing."""
        empty_df = create_empty_df(spark, schema)
        if not Location(spark, path).exists():
            return empty_df
        reader = spark.read.format(self.source).options(**self.options).schema(schema)
        return reader.load(path).select(*map(named, empty_df.columns))

    def withdraw(self, spark: SparkSession, path: str, schema: str) -> None:
        """Truncate an output that marks others as complete, before those are overwritten."""
        if Location(spark, path).exists():
            self.replace(create_empty_df(spark, schema), path)

    def replace(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the directory ``path`` with ``df`` and read the written rows back."""
        self._writer(df, "static").partitionBy(*partition_by).save(path)
        return self.read(df.sparkSession, path, df.schema)

    def replace_run_dates(
        self,
        df: DataFrame,
        path: str,
        run_dates: Collection[date],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the ``run_dates`` partitions with ``df``, leaving other partitions unchanged.

        Writes one file per date, so it is intended for summaries with few rows per date.
        """
        by_date = df.repartition(get_shuffle_partitions(df.sparkSession), "run_date")
        self._replace_partitions(
            by_date.sortWithinPartitions("run_date", *sort_by), path, run_dates
        )

    def replace_large_run_dates(
        self, df: DataFrame, path: str, run_dates: Collection[date]
    ) -> None:
        """Like ``replace_run_dates``, but range partitioning splits large dates across tasks."""
        num_partitions = get_shuffle_partitions(df.sparkSession)
        # Cache the input, because range partitioning takes an extra pass to sample boundaries.
        with cached(df):
            partitioned_df = df.repartitionByRange(
                num_partitions, "run_date", spark_partition_id()
            )
            self._replace_partitions(partitioned_df, path, run_dates)

    def _replace_partitions(
        self, df: DataFrame, path: str, run_dates: Collection[date]
    ) -> None:
        folder = Location(df.sparkSession, path)
        existing_partitions = set(folder.names())
        rerun_dates = {
            day for day in run_dates if f"run_date={day}" in existing_partitions
        }
        # Dynamic overwrite costs an extra rename per partition, which a new output can skip.
        mode = "dynamic" if folder.exists() else "static"
        self._writer(df, mode).partitionBy("run_date").save(path)
        if rerun_dates:
            # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
            for day in sorted(rerun_dates - set(collect_dates(df))):
                self.replace(df.drop("run_date").limit(0), f"{path}/run_date={day}")

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = df.write.format(self.source).mode("overwrite")
        return writer.options(partitionOverwriteMode=overwrite_mode, **self.options)


CSV = Format(
    "csv",
    {
        "header": True,
        "escape": '"',
        # With the default value, the reader drops a NUL character adjacent to a quote.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
)
JSON = Format("json", {"ignoreNullFields": False})
PARQUET = Format("parquet")
