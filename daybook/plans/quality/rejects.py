"""Analysis of rejected rows: overlapping rule failures, review samples and revenue impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    least,
    lit,
    nullif,
    substring_index,
    when,
)

from daybook.functions.money import as_double, line_amount
from daybook.operators import validation
from daybook.operators.days import broadcast_days, month_start
from daybook.operators.revenue import COMPLETED
from daybook.operators.sampling import sample_per_group
from daybook.operators.validation import ORPHAN_ITEM, REASON_COLUMN, all_failures
from daybook.plans.book import Book, union_sources
from daybook.plans.daily.backfill import list_rejects


def count_failure_patterns(book: Book) -> DataFrame:
    """Count rejected rows for each combination of failed validation rules."""
    orders = book.orders.select(
        all_failures(validation.order_rules()).alias("failed_rules"),
        lit(1).alias("rows"),
    )
    value_failures = all_failures(validation.item_value_rules()).alias("bad_values")
    item_counts = book.items.groupBy("order_id", value_failures).agg(
        count("*").alias("rows")
    )
    failed_rules = concat_ws(
        "+", nullif("bad_values", lit("")), when(col("status").isNull(), ORPHAN_ITEM)
    )
    items = book.join_valid_orders(item_counts, "left").select(
        failed_rules.alias("failed_rules"), "rows"
    )
    first_rule = substring_index("failed_rules", "+", 1)
    return (
        union_sources(orders, items)
        .filter(col("failed_rules") != "")
        .groupBy("source_table", "failed_rules", first_rule.alias("recorded_reason"))
        .agg(F.sum("rows").alias("row_count"))
    )


def rule_failure_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by all the rules they fail, not just the single recorded reason."""
    return count_failure_patterns(Book.read(spark, data_dir))


def reject_review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of rejects per reason, with sampling weights."""
    rejects = list_rejects(Book.read(spark, data_dir, per_run_date=True))
    population = col("population")
    return sample_per_group(rejects, [REASON_COLUMN], size, seed).select(
        REASON_COLUMN,
        "sample_no",
        "source_table",
        "run_date",
        "order_id",
        "item_id",
        population,
        (population / least(population, lit(size))).alias("weight"),
    )


def summarize_item_outcomes(book: Book) -> DataFrame:
    """Aggregate item counts and amounts by run month, outcome and order status."""
    run_month = month_start("run_date").alias("run_month")
    order_totals = (
        validation.tag_item_values(book.items)
        .groupBy("order_id", run_month, REASON_COLUMN)
        .agg(count("*").alias("items"), F.sum(line_amount()).alias("amount"))
    )
    reason = col(REASON_COLUMN)
    status = col("status")
    bucket = (
        when(reason.isNotNull(), reason)
        .when(status.isNull(), ORPHAN_ITEM)
        .when(status == COMPLETED, "recognized")
        .otherwise("not_completed")
    )
    order_status = when(reason.isNull(), status).alias("order_status")
    bucket_totals = (
        book.join_valid_orders(order_totals, "left")
        .groupBy("run_month", bucket.alias("bucket"), order_status)
        .agg(F.sum("items").alias("item_count"), F.sum("amount").alias("amount"))
    )
    monthly_counts = book.raw_items.groupBy(run_month).agg(
        count("*").alias("month_items")
    )
    return bucket_totals.join(broadcast_days(monthly_counts), "run_month").select(
        "run_month",
        "bucket",
        "order_status",
        "item_count",
        (col("item_count") / col("month_items")).alias("item_share"),
        as_double("amount"),
    )


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all input items by outcome: rejected, order not completed, or recognized."""
    return summarize_item_outcomes(Book.read(spark, data_dir))
