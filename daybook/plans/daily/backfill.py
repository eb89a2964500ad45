"""Backfill of the daily job across all stored run dates.

The run date is part of every key, so all batches share the same scans and shuffles.
"""

from collections import defaultdict
from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    octet_length,
    when,
    xxhash64,
)

from daybook.functions.money import null_to_zero
from daybook.functions.text import named
from daybook.operators.cleaning import get_string_columns
from daybook.operators.report import (
    compute_batch_metrics,
    flatten_report,
    summarize_batches,
    compute_order_stats,
)
from daybook.operators.validation import (
    REASON_COLUMN,
    filter_rejected_rows,
    tag_items,
    filter_valid_rows,
)
from daybook.plans.book import Book, union_sources
from daybook.plans.daily.batch import process_batches
from daybook.session import checkpoint, new_scratch_path, scratch_table
from daybook.sources.outputs import DatedFolder

STEP_BYTES = 2**38


def rerun_dates(book: Book, folder: DatedFolder, run_dates: Collection[date]) -> None:
    """Run the daily job for each of ``run_dates``, overwriting their outputs in ``folder``."""
    date_filter = col("run_date").isin(*run_dates)
    raw_orders = book.raw_orders.filter(date_filter)
    raw_items = book.raw_items.filter(date_filter)
    batches = Book(
        raw_orders, raw_items, per_run_date=True, null_tokens=book.null_tokens
    )
    with process_batches(batches) as outputs:
        folder.write(outputs, run_dates)


def fingerprint_batches(book: Book) -> list[Row]:
    """Return the raw input size in ``bytes`` and a ``fingerprint`` per ``run_date``, oldest first.

    The fingerprint sums row hashes, so it is sensitive to duplicates but not to row order.
    """

    def compute_row_stats(df: DataFrame) -> DataFrame:
        columns = [named(name) for name in df.columns]
        row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20)")
        size = sum(
            null_to_zero(octet_length(named(name))) + 1
            for name in get_string_columns(df)
        )
        return df.select("run_date", size.alias("size"), row_hash.alias("hash"))

    stats = compute_row_stats(book.raw_orders).union(compute_row_stats(book.raw_items))
    fingerprint = concat_ws(":", count("*"), F.sum("hash")).alias("fingerprint")
    return sorted(
        stats.groupBy("run_date")
        .agg(F.sum("size").alias("bytes"), fingerprint)
        .collect()
    )


def backfill(
    book: Book,
    folder: DatedFolder,
    force_dates: Collection[date] = (),
    step_bytes: int = STEP_BYTES,
) -> list[date]:
    """Process and return the dates that are incomplete, have changed input or are in ``force_dates``.

    Dates run in steps of about ``step_bytes`` of raw text, so an interruption loses at most one step.
    """
    processed = {
        day: digest
        for day, digest in folder.fingerprints().items()
        if day not in force_dates
    }
    pending = [
        row
        for row in fingerprint_batches(book)
        if processed.get(row.run_date) != row.fingerprint
    ]
    steps, cumulative_bytes = defaultdict(dict), 0
    for batch in pending:
        steps[cumulative_bytes // step_bytes][batch.run_date] = batch.fingerprint
        cumulative_bytes += batch.bytes
    for step in steps.values():
        rerun_dates(book, folder, step)
    return [batch.run_date for batch in pending]


def backfill_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    force_dates: Collection[date] = (),
    step_bytes: int = STEP_BYTES,
) -> DataFrame:
    """Run the daily job for each new, changed or forced date, and return every batch's revenue."""
    folder = DatedFolder(spark, output_dir or new_scratch_path(spark, "backfill"))
    backfill(Book.read(spark, data_dir), folder, force_dates, step_bytes)
    return folder.revenue()


def reprocess(
    book: Book,
    folder: DatedFolder,
    force_dates: Collection[date] = (),
    step_bytes: int = STEP_BYTES,
) -> DataFrame:
    """Run ``backfill`` and return the action taken for each date, with before and after metrics."""

    def read_metrics(suffix: str) -> DataFrame:
        metrics = flatten_report(folder.reports()).withColumnRenamed(
            "total_revenue", "revenue"
        )
        names = ("revenue", "rejected_orders", "rejected_items")
        return metrics.select(
            "run_date", *[col(name).alias(f"{name}_{suffix}") for name in names]
        )

    before = scratch_table(read_metrics("before"), "figures-before")
    was_run = col("run_date").isin(backfill(book, folder, force_dates, step_bytes))
    action = (
        when(isnull("revenue_before"), "added").when(was_run, "rerun").otherwise("kept")
    )
    joined = book.run_dates.join(before, "run_date", "left").join(
        read_metrics("after"), "run_date"
    )
    return joined.select("run_date", action.alias("action"), *joined.columns[1:])


def compute_quality_metrics(book: Book) -> DataFrame:
    """Compute a flat row of data quality metrics per batch, in one pass over each input."""
    order_stats = compute_order_stats(book.orders, book.items, book.keys)
    return compute_batch_metrics(
        summarize_batches(order_stats, book.batch_keys), book.batch_keys
    )


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a nested JSON report for each run date, and return the stored metrics flattened."""
    started_at = datetime.now(timezone.utc)
    folder = DatedFolder(spark, output_dir or new_scratch_path(spark, "reports"))
    metrics = checkpoint(
        compute_quality_metrics(Book.read(spark, data_dir, per_run_date=True))
    )
    folder.write_reports(metrics, started_at)
    return flatten_report(folder.reports())


def list_rejects(book: Book) -> DataFrame:
    """Return the IDs and rejection reason of every rejected order and item."""
    orders = checkpoint(book.orders.select("run_date", "order_id", REASON_COLUMN))
    items = tag_items(book.items, filter_valid_rows(orders), book.keys)
    rejected = union_sources(filter_rejected_rows(orders), filter_rejected_rows(items))
    return rejected.select(
        "run_date", "source_table", "order_id", "item_id", REASON_COLUMN
    )


def rejection_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected rows of each run date, excluding versions dropped by deduplication."""
    return list_rejects(Book.read(spark, data_dir, per_run_date=True))
