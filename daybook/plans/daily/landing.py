"""Validate CSV files in the landing directory and run the daily job on the ready batches."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_position, col, count, explode

from daybook.functions.money import null_to_zero
from daybook.operators.report import OUTPUT_METRICS, flatten_report
from daybook.plans.book import Book
from daybook.plans.daily.batch import process_batches
from daybook.session import cached, checkpoint, run_concurrently, new_scratch_path
from daybook.sources.csv_files import ITEMS, ORDERS
from daybook.sources.landed import (
    READY,
    Landing,
    cell,
    get_extra_fields,
    required_columns,
)
from daybook.sources.outputs import DatedFolder, Outputs

logger = logging.getLogger(__name__)

SCANNED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "item_id",
    "product_id",
    "quantity",
    "unit_price",
    "ingested_at",
)


def csv_string_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed records as untrimmed string columns, mapped by each file's own header."""
    records = Landing.read(spark, data_dir).split_records()
    return records.select(
        "record_id",
        "file_name",
        "malformed",
        *[cell(name).alias(name) for name in SCANNED_COLUMNS],
        get_extra_fields(SCANNED_COLUMNS).alias("extras"),
    )


def check_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kind, run date, missing columns and malformed records of each landed file."""
    return Landing.read(spark, data_dir).check_files()


def dated_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run date's file pair can be loaded and, if not, which file blocks it."""
    return Landing.read(spark, data_dir).check_batches()


def profile_header_columns(landing: Landing) -> DataFrame:
    """Return each file's normalized column names with their positions and populated counts."""
    column_name = explode(array_distinct("header")).alias("column_name")
    filled_counts = (
        landing.split_records()
        .select("*", column_name)
        .groupBy("file_id", "column_name")
        .agg(count(cell(col("column_name"))).alias("filled"))
    )
    return (
        landing.files.select("*", column_name)
        .join(filled_counts, ["file_id", "column_name"], "left")
        .select(
            "file_id",
            "file_name",
            array_position("header", col("column_name")).alias("position"),
            "column_name",
            null_to_zero("filled").alias("filled_count"),
        )
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized header of each landed file, one row per column."""
    return profile_header_columns(Landing.read(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence and populated count of each required column in each batch file."""
    landing = Landing.read(spark, data_dir)
    required = landing.files.withColumn("column_name", explode(required_columns()))
    join_keys = ["file_id", "file_name", "column_name"]
    return required.join(profile_header_columns(landing), join_keys, "left").select(
        *join_keys,
        col("position").isNotNull().alias("present"),
        null_to_zero("filled_count").alias("filled_count"),
    )


@contextmanager
def process_landed(landing: Landing, run_dates: DataFrame) -> Iterator[Outputs]:
    """Apply the daily rules to the landed batches of ``run_dates``, which must all be ready."""
    raw_orders = landing.raw_rows(ORDERS, run_dates)
    raw_items = landing.raw_rows(ITEMS, run_dates)
    book = Book(raw_orders, raw_items, per_run_date=True)
    with cached(book.items_to_check), process_batches(book, run_dates) as outputs:
        yield outputs


def run_ready_batches(landing: Landing, folder: DatedFolder) -> list[date]:
    """Write outputs for ready batches and failure reasons for the rest; return the ready dates."""
    batches = checkpoint(landing.check_batches())
    states = dict(batches.select("run_date", "state").collect())
    for run_date, state in sorted(states.items()):
        if state != READY:
            logger.warning("The batch of %s is not loaded: %s", run_date, state)
    ready_dates = [run_date for run_date, state in states.items() if state == READY]
    is_ready = col("state") == READY

    def write_outputs() -> None:
        with process_landed(landing, batches.filter(is_ready)) as outputs:
            folder.write(outputs, ready_dates)

    failed_batches = batches.filter(~is_ready)
    run_concurrently(
        landing.spark,
        write_outputs,
        lambda: folder.write_failures(failed_batches, states),
    )
    return ready_dates


def run_landed_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job on all landed files. An invalid batch does not block the others.

    Returns the summary metrics of the reports written by this run.
    """
    folder = DatedFolder(spark, output_dir or new_scratch_path(spark, "landed"))
    ready_dates = run_ready_batches(Landing.read(spark, data_dir), folder)
    return read_summary_metrics(folder).filter(col("run_date").isin(ready_dates))


def read_summary_metrics(folder: DatedFolder) -> DataFrame:
    """Read the input, duplicate, rejection and revenue metrics from each stored report."""
    return flatten_report(folder.reports()).select(
        "run_date",
        "input_orders",
        "input_items",
        "duplicate_orders",
        "rejected_orders",
        "rejected_items",
        *OUTPUT_METRICS,
    )
