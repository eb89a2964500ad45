"""Read unparsed CSV input from two landing tables, one of files and one of records.

Each file is parsed against its own header, and all files are read in a single distributed pass.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from daybook.functions.csv_fields import parse_header_names, is_blank, split_fields
from daybook.functions.money import null_to_zero
from daybook.functions.parsing import DATE_PATTERN, parse_plain_date
from daybook.functions.text import NULL_TOKENS, null_if_token
from daybook.operators.days import broadcast_days
from daybook.operators.skew import fits_broadcast, salted_join
from daybook.sources.csv_files import (
    ITEMS,
    MALFORMED_RECORD,
    MISSING_COLUMNS,
    MISSING_FILE,
    ORDERS,
    REQUIRED_COLUMNS,
    normalize_column_names,
)
from daybook.sources.tables import LANDED_FILES, LANDED_RECORDS

# The state of a batch whose two files both passed validation.
READY = "ready"

# The columns that the daily job recognizes for each kind of file.
KNOWN_COLUMNS = {
    ORDERS: REQUIRED_COLUMNS[ORDERS],
    ITEMS: (
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "ingested_at",
    ),
}

_FILE_NAME = rf"\A({ORDERS}|{ITEMS})_({DATE_PATTERN})\.csv\z"


def parse_file_names(files_df: DataFrame) -> DataFrame:
    """Add ``kind`` and ``run_date`` parsed from ``file_name``; both are null if unrecognized."""
    run_date = parse_plain_date(regexp_extract("file_name", _FILE_NAME, 2))
    kind = when(run_date.isNotNull(), regexp_extract("file_name", _FILE_NAME, 1))
    return files_df.withColumns({"kind": kind, "run_date": run_date})


def required_columns() -> Column:
    """Return the sorted required columns for a file's ``kind``, or null if it is unrecognized."""
    order_cols, item_cols = (
        lit(sorted(REQUIRED_COLUMNS[kind])) for kind in (ORDERS, ITEMS)
    )
    return when(col("kind") == ORDERS, order_cols).when(col("kind") == ITEMS, item_cols)


def get_field(name: Column | str) -> Column:
    """Return a parsed record's field for the first header matching ``name``, or null if absent."""
    return get("fields", array_position("header", name).cast("int") - 1)


def cell(name: Column | str) -> Column:
    """Like ``get_field``, but also convert empty strings and null tokens to null."""
    return null_if_token(get_field(name), ("", *NULL_TOKENS))


def get_extra_fields(known_columns: Sequence[str]) -> Column:
    """Return name/value structs for the fields not in ``known_columns``, in header order."""

    def to_entry(name: Column) -> Column:
        return struct(name.alias("name"), cell(name).alias("value"))

    extra_columns = array_except("header", lit(list(known_columns)))
    return when(~col("malformed"), transform(extra_columns, to_entry))


class Landing:
    """Parses and validates landed files and their records."""

    def __init__(self, files_df: DataFrame, records_df: DataFrame):
        self.spark = files_df.sparkSession
        self.files = parse_file_names(files_df).withColumn(
            "header", parse_header_names(col("header_text"))
        )
        self._records = records_df

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Load the landing tables from ``data_dir``."""
        return cls(
            LANDED_FILES.read(spark, data_dir), LANDED_RECORDS.read(spark, data_dir)
        )

    def split_records(self, files_df: DataFrame | None = None) -> DataFrame:
        """Parse the non-blank records of ``files_df`` (default: all files) and add file metadata.

        ``malformed`` flags bad quoting or more fields than the header; ``fields`` is then null.
        """
        files_df = (self.files if files_df is None else files_df).drop("header_text")
        non_blank_df = self._records.filter(~is_blank(col("record_text")))
        if self._has_few_files:
            records_df = non_blank_df.join(broadcast(files_df), "file_id")
        else:
            records_df = salted_join(non_blank_df, files_df, ["file_id"])
        fields = col("fields")
        is_malformed = fields.isNull() | (size(fields) > size("header"))
        return records_df.withColumn(
            "fields", split_fields(col("record_text"))
        ).withColumns(
            {"malformed": is_malformed, "fields": when(~is_malformed, fields)}
        )

    def check_files(self) -> DataFrame:
        """Return each file's missing required columns and its total and malformed record counts."""
        counts_df = (
            self.split_records()
            .groupBy("file_id")
            .agg(count("*").alias("records"), count_if("malformed").alias("malformed"))
        )
        return self.files.join(counts_df, "file_id", "left").select(
            "file_id",
            "file_name",
            "kind",
            "run_date",
            array_except(required_columns(), "header").alias("missing_columns"),
            null_to_zero("records").alias("record_count"),
            null_to_zero("malformed").alias("malformed_count"),
        )

    def check_batches(self) -> DataFrame:
        """Return each run date's state, failed file and record counts for both files."""
        error = when(size("missing_columns") > 0, MISSING_COLUMNS).when(
            col("malformed_count") > 0, MALFORMED_RECORD
        )
        result = struct(error.alias("fault"), "record_count")
        batches_df = (
            self.check_files()
            .filter(col("run_date").isNotNull())
            .groupBy("run_date")
            .agg(
                *[
                    F.max(when(col("kind") == k, result)).alias(k)
                    for k in (ORDERS, ITEMS)
                ]
            )
        )
        failure = coalesce(_file_failure(ORDERS), _file_failure(ITEMS))
        return batches_df.select(
            "run_date",
            coalesce(failure["fault"], lit(READY)).alias("state"),
            failure["file_name"].alias("failed_file"),
            col(ORDERS)["record_count"].alias("order_records"),
            col(ITEMS)["record_count"].alias("item_records"),
        )

    def raw_rows(self, kind: str, run_dates_df: DataFrame) -> DataFrame:
        """Return the raw orders or items for the batches in ``run_dates_df``.

        The schema includes the extra columns of all their files, null where a file lacks them.
        """
        files_df = self.files.filter(col("kind") == kind).join(
            broadcast_days(run_dates_df.select("run_date")), "run_date", "left_semi"
        )
        aliases = {name: name for name in KNOWN_COLUMNS[kind]}
        # Collect only the distinct headers, which are needed to build the schema.
        for (header,) in sorted(files_df.select("header").distinct().collect()):
            for source_name, name in zip(header, normalize_column_names(header)):
                while source_name not in aliases and name in aliases.values():
                    name += "_"
                aliases.setdefault(source_name, name)
        raw_df = self.split_records(files_df).select(
            col("record_id").alias("line_id"),
            *[
                get_field(source_name).alias(name)
                for source_name, name in aliases.items()
            ],
            "run_date",
        )
        return raw_df if kind == ORDERS else raw_df.drop("line_id")

    @cached_property
    def _has_few_files(self) -> bool:
        return fits_broadcast(self.files)


def _file_failure(kind: str) -> Column:
    """Return the error code and name of a batch's ``kind`` file, or null if the file is valid."""
    error = when(col(kind).isNull(), MISSING_FILE).otherwise(col(kind)["fault"])
    file_name = concat(lit(f"{kind}_"), col("run_date").cast("string"), lit(".csv"))
    return when(
        error.isNotNull(), struct(error.alias("fault"), file_name.alias("file_name"))
    )
