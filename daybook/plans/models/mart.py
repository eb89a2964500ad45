"""The daily revenue mart and its reconciliation against the daily job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from daybook.functions.money import add_amounts, as_double, negate_amount
from daybook.operators.revenue import (
    completed,
    daily_totals,
    order_totals,
    get_priced_items,
)
from daybook.operators.skew import find_hot_keys, salted_join, prevent_broadcast
from daybook.operators.validation import tag_orders, filter_valid_rows
from daybook.plans.book import Book
from daybook.plans.models.staging import (
    ITEM_COLUMNS,
    register_temp_view,
    stage_items,
    stage_orders,
    stg_order_items,
    stg_orders,
)


def compute_mart_order_totals(
    staged_orders: DataFrame, staged_items: DataFrame
) -> DataFrame:
    """Compute the exact total of each order included in the mart."""
    return order_totals(filter_valid_rows(tag_orders(staged_orders)), staged_items)


def mart_daily_revenue(
    spark: SparkSession, data_dir: str, repair: bool = True
) -> DataFrame:
    """Register both staging views and then ``mart_daily_revenue``, whose revenue is unrounded."""
    orders = stg_orders(spark, data_dir, repair)
    items = stg_order_items(spark, data_dir, repair)
    daily_revenue = daily_totals(compute_mart_order_totals(orders, items)).orderBy(
        "order_date"
    )
    return register_temp_view(daily_revenue, "mart_daily_revenue")


def filter_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with all four required fields. Empty strings count as present."""
    return filter_valid_rows(tag_orders(stg_orders(spark, data_dir)))


def filter_valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged items with a non-null quantity and a price of at least 0.01."""
    return get_priced_items(stg_order_items(spark, data_dir)).drop("amount")


def semi_join_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid staged items that belong to a valid staged order of any status."""
    orders = filter_valid_orders(spark, data_dir).select("order_id")
    return _join_valid_items(spark, data_dir, orders, "left_semi").select(*ITEM_COLUMNS)


def join_items_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items that the mart aggregates, each with its completed order's date."""
    orders = completed(filter_valid_orders(spark, data_dir)).select(
        "order_id", "order_date"
    )
    line_items = _join_valid_items(spark, data_dir, orders, "inner")
    return line_items.select("order_date", "order_id", "item_id", "amount")


def reconcile(batch_totals: DataFrame, mart_totals: DataFrame) -> DataFrame:
    """Return orders that are missing from either input or differ in date or exact total."""

    def prefix_columns(totals: DataFrame, prefix: str) -> DataFrame:
        return totals.select(
            "order_id",
            col("order_date").alias(f"{prefix}_date"),
            col("order_total").alias(f"{prefix}_total"),
        )

    difference_kind = (
        when(col("mart_date").isNull(), "batch_only")
        .when(col("batch_date").isNull(), "mart_only")
        .when(col("batch_date") != col("mart_date"), "date_differs")
        .when(col("gap") != 0, "total_differs")
    )
    return (
        prefix_columns(batch_totals, "batch")
        .join(prefix_columns(mart_totals, "mart"), "order_id", "full")
        .withColumn(
            "gap", add_amounts(col("batch_total"), negate_amount(col("mart_total")))
        )
        .select(
            "order_id",
            difference_kind.alias("difference_kind"),
            "batch_date",
            "mart_date",
            *map(as_double, ("batch_total", "mart_total", "gap")),
        )
        .filter(col("difference_kind").isNotNull())
    )


def reconcile_batch_and_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders on which the daily job and the mart differ due to their dirty-data rules."""
    book = Book.read(spark, data_dir)
    mart_totals = compute_mart_order_totals(
        stage_orders(book.raw_orders), stage_items(book.raw_items)
    )
    return reconcile(book.order_revenue, mart_totals)


def _join_valid_items(
    spark: SparkSession, data_dir: str, orders: DataFrame, how: str
) -> DataFrame:
    items = stg_order_items(spark, data_dir)
    hot_keys = find_hot_keys(items, ["order_id"])
    return salted_join(
        get_priced_items(items), prevent_broadcast(orders), ["order_id"], how, hot_keys
    )
