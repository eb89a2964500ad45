"""Individual steps of the daily job, run over all run dates together to help debug metrics."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    inline,
    lit,
    lower,
    struct,
)

from daybook.functions import money, parsing, text
from daybook.operators import report, revenue, validation
from daybook.operators.cleaning import get_string_columns
from daybook.operators.validation import REASON_COLUMN, filter_rejected_rows
from daybook.plans.book import Book, OrderBook, union_sources
from daybook.plans.daily.backfill import list_rejects, compute_quality_metrics
from daybook.plans.daily.batch import REDELIVERY_DATE
from daybook.plans.daily.stages import clean_items
from daybook.session import checkpoint, run_concurrently, new_scratch_path
from daybook.sources.csv_files import parse_run_date
from daybook.sources.outputs import REJECTED_ITEMS, REJECTED_ORDERS, RunFolder
from daybook.sources.tables import RAW_ITEMS, RAW_ORDERS


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace tokens such as ``N/A`` in raw orders with null, before any trimming."""
    return _transform_string_columns(
        RAW_ORDERS.read(spark, data_dir), text.null_if_token
    )


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the string columns of raw orders."""
    return _transform_string_columns(
        RAW_ORDERS.read(spark, data_dir), text.trim_white_space
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the string columns of raw orders and convert blank values to null."""
    return _transform_string_columns(
        RAW_ORDERS.read(spark, data_dir), text.trim_to_null
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw status with its normalized value."""
    return _profile_parsed_values(RAW_ORDERS.read(spark, data_dir), ["status"], lower)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw order date with its parsed date."""
    return _profile_parsed_values(
        RAW_ORDERS.read(spark, data_dir), ["order_date"], parsing.parse_date
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw order ingestion time with its parsed timestamp."""
    return _profile_parsed_values(
        RAW_ORDERS.read(spark, data_dir), ["ingested_at"], parsing.parse_timestamp
    )


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw quantity and unit price with its parsed number."""
    raw_items = RAW_ITEMS.read(spark, data_dir)
    return _profile_parsed_values(
        raw_items, ["quantity", "unit_price"], parsing.parse_number
    )


def sort_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort cleaned order versions by key, then by deduplication precedence (latest first)."""
    return OrderBook.read(spark, data_dir).versions.orderBy(
        asc_nulls_last("order_id"), desc_nulls_last("ingested_at"), "line_id"
    )


def tag_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every order version, before deduplication, with its first missing required field."""
    versions = OrderBook.read(spark, data_dir).versions
    return validation.tag_orders(versions).select("line_id", "order_id", REASON_COLUMN)


def distinct_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order IDs used to detect orphan items."""
    return OrderBook.read(spark, data_dir).valid_orders.select("order_id")


def tag_item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every item with its first failed value rule, without checking its parent order."""
    tagged = validation.tag_item_values(clean_items(spark, data_dir))
    return tagged.select("item_id", "order_id", "quantity", "unit_price", REASON_COLUMN)


def tag_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that pass value validation but have no matching valid order."""
    tagged = Book.read(spark, data_dir).tagged_items
    orphans = tagged.filter(col(REASON_COLUMN) == validation.ORPHAN_ITEM)
    return orphans.select("run_date", "item_id", "order_id", REASON_COLUMN)


def split_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and items that remain quarantined when all run dates are processed together."""
    return list_rejects(Book.read(spark, data_dir))


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders whose latest version is completed, with or without items."""
    orders = revenue.completed(OrderBook.read(spark, data_dir).valid_orders)
    return orders.select("order_id", "customer_id", "order_date", "ingested_at")


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item with its exact amount, which is null if the item fails a value rule."""
    amount = money.line_amount().cast(money.AMOUNT_TYPE).alias("amount")
    items = clean_items(spark, data_dir)
    return items.select("item_id", "order_id", "quantity", "unit_price", amount)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded revenue and order count per order date."""
    return revenue.daily_totals(Book.read(spark, data_dir).order_revenue)


def round_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily revenue alongside the reported value, rounded to cents."""
    return daily_totals(spark, data_dir).select(
        "order_date",
        col("total_revenue").alias("exact_revenue"),
        money.round_to_cents("total_revenue").cast("double").alias("total_revenue"),
    )


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue as decimals rounded to cents, sorted by date as in the output."""
    return Book.read(spark, data_dir).daily_revenue.orderBy("order_date")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, rejected and valid row counts for orders and items."""
    return _compute_overall_metrics(spark, data_dir).select(
        "input_orders",
        "rejected_orders",
        "valid_orders",
        "input_items",
        "rejected_items",
        "valid_items",
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by deduplication. Items are never deduplicated."""
    return OrderBook.read(spark, data_dir).orders.agg(
        money.null_to_zero(F.sum("duplicates_removed")).alias("duplicate_orders"),
        lit(0).cast("bigint").alias("duplicate_items"),
    )


def orphan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items rejected only because they have no matching valid order."""
    return _compute_overall_metrics(spark, data_dir).select("orphan_items")


def reason_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by source table and rejection reason, omitting zero counts."""
    counts = [
        struct(
            lit(table).alias("source_table"),
            lit(reason).alias(REASON_COLUMN),
            col(metric).alias("row_count"),
        )
        for table, reasons in report.REASON_METRICS.items()
        for reason, metric in reasons.items()
    ]
    histogram = _compute_overall_metrics(spark, data_dir).select(inline(array(*counts)))
    return histogram.filter(col("row_count") > 0)


def output_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue row count, the sum of rounded revenue and the total order count."""
    return _compute_overall_metrics(spark, data_dir).select(
        "daily_revenue_rows", money.as_double("total_revenue"), "total_orders_count"
    )


def revenue_csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the daily revenue to CSV and return the stored rows."""
    folder = RunFolder(spark, output_dir or new_scratch_path(spark, "revenue"))
    folder.write_revenue(Book.read(spark, data_dir).daily_revenue)
    return folder.revenue()


def rejects_csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the rejected orders and items to CSV and return the union of the stored rows."""
    book = Book.read(spark, data_dir)
    folder = RunFolder(spark, output_dir or new_scratch_path(spark, "rejects"))
    rejected_orders = filter_rejected_rows(book.whole_orders).drop(
        "line_id", "duplicates_removed"
    )
    stored_rejects = run_concurrently(
        spark,
        lambda: folder.write_rejects(rejected_orders, REJECTED_ORDERS),
        lambda: folder.write_rejects(
            filter_rejected_rows(book.tagged_items), REJECTED_ITEMS
        ),
    )
    return union_sources(*stored_rejects)


def report_json_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: str = REDELIVERY_DATE,
) -> DataFrame:
    """Write only the nested JSON report, labeled ``run_date``, and return its flattened metrics."""
    folder = RunFolder(spark, output_dir or new_scratch_path(spark, "report"))
    now = datetime.now(timezone.utc)
    metrics = checkpoint(_compute_overall_metrics(spark, data_dir))
    folder.write_report(
        metrics.withColumn("run_date", lit(parse_run_date(run_date))), now
    )
    return report.flatten_report(folder.report()).drop("run_date")


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns(
        {name: transform(col(name)) for name in get_string_columns(df)}
    )


def _profile_parsed_values(
    df: DataFrame, columns: list[str], parse: parsing.Parser
) -> DataFrame:
    """Return each distinct raw value in ``columns`` with its frequency and parsed value."""
    value_counts = (
        df.unpivot([], columns, "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("cell_count"))
    )
    cleaned = value_counts.withColumn("value", text.clean_text(col("raw_value")))
    return cleaned.withColumn("value", parse(col("value")))


def _compute_overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one row of quality metrics, treating all stored rows as a single batch."""
    return compute_quality_metrics(Book.read(spark, data_dir))
