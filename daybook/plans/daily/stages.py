"""Stages of the daily job, exposed as standalone jobs that process all run dates together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from daybook.functions.money import as_double
from daybook.operators.cleaning import standardize_items
from daybook.operators.validation import (
    REASON_COLUMN,
    filter_rejected_rows,
    filter_valid_rows,
)
from daybook.plans.book import Book, OrderBook
from daybook.session import cached, run_concurrently, new_scratch_path
from daybook.sources.formats import PARQUET
from daybook.sources.tables import RAW_ITEMS


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all order versions: trim strings, lowercase status and null out unparseable values."""
    return OrderBook.read(spark, data_dir).versions


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all items: trim strings, parse exact numbers and null out unparseable values."""
    return standardize_items(RAW_ITEMS.read(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full record of each order with its duplicate count, sorted by key."""
    latest_orders = OrderBook.read(spark, data_dir).whole_orders.drop(REASON_COLUMN)
    return latest_orders.orderBy(asc_nulls_last("order_id"))


def write_valid_and_rejected(
    tagged: DataFrame, output_dir: str, name: str
) -> DataFrame:
    """Overwrite the ``valid_<name>`` and ``rejected_<name>`` tables and return their union."""
    with cached(tagged):
        rejected, valid = run_concurrently(
            tagged.sparkSession,
            lambda: PARQUET.replace(
                filter_rejected_rows(tagged), f"{output_dir}/rejected_{name}"
            ),
            lambda: PARQUET.replace(
                filter_valid_rows(tagged), f"{output_dir}/valid_{name}"
            ),
        )
    return rejected.unionByName(valid, allowMissingColumns=True)


def validate_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected orders separately; return each with its first missing field."""
    orders = OrderBook.read(spark, data_dir).whole_orders.drop(
        "run_date", "duplicates_removed"
    )
    return write_valid_and_rejected(
        orders, output_dir or new_scratch_path(spark, "validated"), "orders"
    )


def validate_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected items separately; return each with its first failed rule."""
    items = Book.read(spark, data_dir).tagged_items.drop("run_date")
    return write_valid_and_rejected(
        items, output_dir or new_scratch_path(spark, "validated"), "items"
    )


def revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid items of completed orders with order date, customer and line amount."""
    return Book.read(spark, data_dir).revenue_lines.select(
        "order_date",
        "order_id",
        "customer_id",
        "item_id",
        "product_id",
        "quantity",
        "unit_price",
        "amount",
    )


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact total of each completed order with at least one valid item."""
    return Book.read(spark, data_dir).order_revenue


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and order count per order date from the raw tables, sorted by date."""
    daily_totals = Book.read(spark, data_dir).daily_revenue
    return daily_totals.withColumn("total_revenue", as_double("total_revenue")).orderBy(
        "order_date"
    )
