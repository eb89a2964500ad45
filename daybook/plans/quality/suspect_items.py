"""Detection of duplicate items and price outliers that pass validation but distort revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from daybook.functions.money import ratio
from daybook.operators.cleaning import filter_without_pushdown
from daybook.operators.ordered import compute_exact_medians
from daybook.operators.revenue import get_priced_items
from daybook.operators.skew import find_hot_keys, adaptive_join
from daybook.plans.book import Book
from daybook.plans.daily.stages import clean_items


def find_duplicate_items(book: Book) -> DataFrame:
    """Return the item IDs that count toward revenue more than once within an order."""
    keys = ["order_id", "item_id"]
    items = book.items.dropna(subset=keys)
    regular_items, hot_items = find_hot_keys(items, keys).split(get_priced_items(items))
    # Duplicates are rare, so filter out unique items before the expensive distinct counts.
    copy_count = count("*").over(Window.partitionBy(keys))
    duplicates = (
        regular_items.withColumn("copies", copy_count)
        .filter(col("copies") > 1)
        .drop("copies")
    )
    variant = struct("product_id", "quantity", "unit_price")
    totals = (
        (duplicates if hot_items is None else duplicates.unionByName(hot_items))
        .groupBy(keys)
        .agg(
            count("*").alias("copy_count"),
            count_distinct("run_date").alias("batch_count"),
            count_distinct(variant).alias("variant_count"),
            F.sum("amount").cast("double").alias("counted_amount"),
            F.min("amount").cast("double").alias("min_amount"),
            F.max("amount").cast("double").alias("max_amount"),
        )
        .filter(col("copy_count") > 1)
    )
    return book.of_completed_orders(totals).select(
        *keys, "order_date", *totals.drop(*keys).columns
    )


def repeated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue from duplicate items, which the daily job does not deduplicate."""
    return find_duplicate_items(Book.read(spark, data_dir))


def find_price_outliers(
    items: DataFrame, factor: int = 5, min_prices: int = 5
) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their product's exact median.

    Products with fewer than ``min_prices`` positive prices are skipped.
    """
    price = col("unit_price")
    median = col("median")
    priced_items = filter_without_pushdown(
        items, col("product_id").isNotNull() & (price > 0)
    )
    medians = compute_exact_medians(priced_items, ["product_id"], "unit_price").filter(
        col("value_count") >= min_prices
    )
    return (
        adaptive_join(priced_items, medians, ["product_id"])
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "run_date",
            "item_id",
            "order_id",
            "product_id",
            price,
            median.cast("double").alias("median_price"),
            ratio(price, median).alias("price_ratio"),
        )
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose price is positive but far from their product's median price."""
    return find_price_outliers(clean_items(spark, data_dir))
