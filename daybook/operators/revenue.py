"""Compute revenue from the valid items of valid, completed orders.

Items are pre-aggregated per order, which makes the join to orders one-to-one and avoids skew: even
a standing order with a third of all items enters the join as a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from daybook.functions.money import line_amount, round_to_cents
from daybook.operators.cleaning import filter_without_pushdown
from daybook.operators.skew import prevent_broadcast
from daybook.operators.validation import is_valid_order

COMPLETED = "completed"
PENDING = "pending"
CANCELLED = "cancelled"


def date_if_status(status: str) -> Column:
    """Return the order date if the order version is valid and has ``status``, otherwise null."""
    return when(is_valid_order() & (col("status") == status), col("order_date"))


def completed(orders_df: DataFrame) -> DataFrame:
    """Return the orders whose cleaned status is exactly ``completed``."""
    return orders_df.filter(col("status") == COMPLETED)


def get_priced_items(items_df: DataFrame) -> DataFrame:
    """Return the items that pass value validation, each with its exact ``amount``."""
    return filter_without_pushdown(
        items_df.withColumn("amount", line_amount()), col("amount").isNotNull()
    )


def aggregate_line_items(
    items_df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate priced items by key into ``line_count``, ``amount`` and any ``extra_aggs``."""
    return (
        get_priced_items(items_df)
        .groupBy(*keys)
        .agg(
            count("*").alias("line_count"), F.sum("amount").alias("amount"), *extra_aggs
        )
    )


def order_totals(
    valid_orders_df: DataFrame, items_df: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Compute the exact total of each completed order that has at least one valid item."""
    return (
        aggregate_line_items(items_df, keys)
        .join(prevent_broadcast(completed(valid_orders_df)), list(keys))
        .select(
            *keys,
            "order_date",
            "customer_id",
            "line_count",
            col("amount").alias("order_total")
        )
    )


def daily_totals(
    order_revenue_df: DataFrame, batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact revenue and order count for each order date."""
    return order_revenue_df.groupBy(*batch_keys, "order_date").agg(
        F.sum("order_total").alias("total_revenue"), count("*").alias("orders_count")
    )


def round_daily_revenue(daily_df: DataFrame) -> DataFrame:
    """Round each day's exact revenue to cents, once, after aggregation."""
    return daily_df.withColumn("total_revenue", round_to_cents("total_revenue"))
