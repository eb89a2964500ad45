"""Find orders for which deduplicating to the latest version may give the wrong result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, min_by, struct, when

from daybook.functions.money import null_to_zero
from daybook.operators.revenue import COMPLETED, aggregate_line_items
from daybook.operators.skew import find_hot_keys, prevent_broadcast
from daybook.operators.validation import REASON_COLUMN, tag_orders
from daybook.operators.versions import version
from daybook.plans.book import Book, OrderBook


def find_superseded_valid_versions(book: Book) -> DataFrame:
    """Return the latest valid version, item count and lost revenue of rejected orders that have one."""
    fallback = when(
        col(REASON_COLUMN).isNull(), version("line_id", "order_date", "status")
    )
    superseded = (
        tag_orders(book.versions)
        .groupBy("order_id")
        .agg(
            F.min(version("line_id", REASON_COLUMN)).alias("newest"),
            F.min(fallback).alias("fallback"),
        )
        .filter(col("newest")[REASON_COLUMN].isNotNull() & col("fallback").isNotNull())
    )
    lost_revenue = when(col("fallback.status") == COMPLETED, col("amount"))
    item_totals = prevent_broadcast(aggregate_line_items(book.items, ["order_id"]))
    return superseded.join(item_totals, "order_id", "left").select(
        "order_id",
        col("newest.line_id").alias("rejected_line_id"),
        col("newest")[REASON_COLUMN].alias(REASON_COLUMN),
        col("fallback.line_id").alias("fallback_line_id"),
        col("fallback.order_date").alias("fallback_date"),
        col("fallback.status").alias("fallback_status"),
        null_to_zero("line_count").alias("orphaned_items"),
        null_to_zero(lost_revenue).cast("double").alias("lost_revenue"),
    )


def hidden_valid_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose invalid latest version supersedes a valid one, with the revenue lost."""
    return find_superseded_valid_versions(Book.read(spark, data_dir))


def find_ties(versions: DataFrame) -> DataFrame:
    """Return orders whose versions at the latest timestamp differ in customer, date or status."""
    keyed_versions = versions.filter(col("order_id").isNotNull())
    non_hot, hot = find_hot_keys(keyed_versions, ["order_id"]).split(keyed_versions)
    return (
        _aggregate_ties(non_hot)
        if hot is None
        else _aggregate_ties(non_hot).unionByName(_aggregate_ties(hot))
    )


def tied_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with conflicting versions where source line order is the only tiebreaker."""
    return find_ties(OrderBook.read(spark, data_dir).versions)


def _aggregate_ties(versions: DataFrame) -> DataFrame:
    value_columns = ("customer_id", "order_date", "status")
    variants = versions.groupBy("order_id", "ingested_at", *value_columns).agg(
        count("*").alias("rows"), F.min("line_id").alias("line_id")
    )
    is_completed = col("status").eqNullSafe(COMPLETED)
    timestamp_stats = variants.groupBy("order_id", "ingested_at").agg(
        F.sum("rows").alias("tied_rows"),
        count("*").alias("variant_count"),
        F.min("line_id").alias("kept_line_id"),
        min_by("status", "line_id").alias("kept_status"),
        (bool_or(is_completed) & ~bool_and(is_completed)).alias("completion_disputed"),
    )
    # The struct is compared by ingested_at first, and null sorts before any timestamp.
    latest = F.max(struct(*timestamp_stats.drop("order_id").columns))
    return (
        timestamp_stats.groupBy("order_id")
        .agg(latest.alias("latest"))
        .select("order_id", "latest.*")
        .filter(col("variant_count") > 1)
    )
