"""Publish valid orders and items as typed Parquet tables, partitioned by order month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from daybook.functions.money import null_to_zero
from daybook.operators.days import month_start
from daybook.operators.revenue import get_priced_items, aggregate_line_items
from daybook.operators.skew import salted_join, prevent_broadcast
from daybook.operators.validation import filter_valid_rows
from daybook.plans.book import Book
from daybook.session import cached, run_concurrently, new_scratch_path
from daybook.sources.formats import JSON, PARQUET

MANIFEST_SCHEMA = """order_month date, order_count bigint, item_count bigint,
    orders_without_items bigint, first_order_date date, last_order_date date, item_amount double"""


def build_manifest(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute summary statistics for each monthly partition of the two tables."""
    keys = ["order_month", "order_id"]
    return (
        orders.join(aggregate_line_items(items, keys), keys, "full")
        .groupBy("order_month")
        .agg(
            count("order_date").alias("order_count"),
            null_to_zero(F.sum("line_count")).alias("item_count"),
            count_if(col("line_count").isNull()).alias("orders_without_items"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            null_to_zero(F.sum("amount")).cast("double").alias("item_amount"),
        )
    )


def publish_tables(book: Book, output_dir: str) -> DataFrame:
    """Overwrite ``orders`` and ``order_items``, then write and return the manifest.

    The manifest is computed from the written files, and is empty while they are being overwritten.
    """
    manifest_path = f"{output_dir}/manifest.json"
    orders = filter_valid_rows(book.whole_orders).drop("duplicates_removed")
    orders = orders.withColumn("order_month", month_start("order_date"))
    order_months = prevent_broadcast(orders.select("order_id", "order_month"))
    priced_items = get_priced_items(book.items).drop("amount")
    items = salted_join(priced_items, order_months, ["order_id"], hot=book.hot_orders)
    JSON.withdraw(book.spark, manifest_path, MANIFEST_SCHEMA)
    with cached(orders):
        written_tables = run_concurrently(
            book.spark,
            lambda: PARQUET.replace(orders, f"{output_dir}/orders", ["order_month"]),
            lambda: PARQUET.replace(
                items, f"{output_dir}/order_items", ["order_month"]
            ),
        )
    return JSON.replace(build_manifest(*written_tables), manifest_path)


def publish_partitioned_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all valid rows partitioned by order month and return the manifest."""
    return publish_tables(
        Book.read(spark, data_dir), output_dir or new_scratch_path(spark, "tables")
    )
