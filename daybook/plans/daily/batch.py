"""The daily job: load a run date's two CSV files, clean, deduplicate, validate, aggregate, write."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.functions.text import NULL_TOKENS
from daybook.operators.report import (
    compute_batch_metrics,
    batch_revenue,
    summarize_batches,
    compute_order_stats,
)
from daybook.operators.validation import filter_rejected_rows
from daybook.plans.book import Book
from daybook.session import cached, checkpoint, new_scratch_path
from daybook.sources.csv_files import (
    catching_malformed_records,
    export_batch,
    parse_run_date,
    read_batch,
)
from daybook.sources.outputs import Outputs, RunFolder
from daybook.sources.tables import RAW_ITEMS, RAW_ORDERS

# The run date used when replaying all stored rows as a single batch. It is only a label.
REDELIVERY_DATE = "2025-03-31"


@contextmanager
def process_batches(
    book: Book, run_dates: DataFrame | None = None
) -> Iterator[Outputs]:
    """Apply the daily rules to all batches in ``book`` and yield the outputs.

    Both inputs are read in full on entering the context, so bad input fails before anything is
    written. ``run_dates`` lists batches that get a report even if they are empty.
    """
    started_at = datetime.now(timezone.utc)
    order_stats = compute_order_stats(book.whole_orders, book.items_to_check, book.keys)
    with cached(order_stats):
        summary = checkpoint(summarize_batches(order_stats, book.batch_keys))
        if run_dates is not None:
            summary = summary.unionByName(
                run_dates.select("run_date"), allowMissingColumns=True
            )
        rejected_orders = filter_rejected_rows(order_stats).select("rejected_order.*")
        has_orphans = ~col("is_valid") & (col("line_count") > 0)
        orphan_keys = order_stats.filter(has_orphans).select(book.keys)
        yield Outputs(
            revenue=batch_revenue(summary, book.batch_keys),
            rejected_orders=rejected_orders.drop("line_id", "duplicates_removed"),
            rejected_items=book.rejected_items(orphan_keys),
            figures=compute_batch_metrics(summary, book.batch_keys),
            started_at=started_at,
        )


@contextmanager
def process_files(
    spark: SparkSession,
    run_date: date,
    input_dir: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> Iterator[Outputs]:
    """Apply the daily rules to the two CSV files of a run date, parsing each file once."""
    started_at = datetime.now(timezone.utc)
    book = Book(*read_batch(spark, input_dir, run_date), null_tokens=null_tokens)
    with (
        catching_malformed_records(),
        cached(book.items_to_check),
        process_batches(book) as outputs,
    ):
        dated_outputs = outputs.each(
            lambda df: df.withColumn("run_date", lit(run_date))
        )
        yield replace(dated_outputs, started_at=started_at)


def run_daily_job(
    spark: SparkSession,
    run_date: str,
    input_dir: str = "data",
    output_dir: str = "output",
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> RunFolder:
    """Process ``orders_<run_date>.csv`` and ``order_items_<run_date>.csv`` into ``output_dir``.

    A malformed date, a missing file or column, or a malformed record fails the run before it
    writes anything. A rerun overwrites all outputs.
    """
    parsed_date = parse_run_date(run_date)
    folder = RunFolder(spark, output_dir)
    with process_files(spark, parsed_date, input_dir, null_tokens) as outputs:
        folder.write(outputs)
    return folder


def run_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: str = REDELIVERY_DATE,
) -> DataFrame:
    """Export both raw tables as one CSV batch, run the daily job, and return its revenue."""
    scratch_dir = new_scratch_path(spark, "batch")
    raw_orders = RAW_ORDERS.read(spark, data_dir)
    raw_items = RAW_ITEMS.read(spark, data_dir)
    export_batch(
        raw_orders, raw_items, f"{scratch_dir}/input", parse_run_date(run_date)
    )
    folder = run_daily_job(
        spark, run_date, f"{scratch_dir}/input", output_dir or f"{scratch_dir}/output"
    )
    return folder.revenue()
