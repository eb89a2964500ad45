"""Product revenue rankings and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    size,
)

from daybook.functions.money import as_double, ratio
from daybook.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from daybook.operators.ordered import walk_in_slices
from daybook.plans.book import Book
from daybook.session import checkpoint


def get_top_products_per_day(order_products: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by exact revenue for each order date.

    Spark applies the rank limit within each task before shuffling by order date.
    """
    rank_window = Window.partitionBy("order_date").orderBy(
        desc("revenue"), "product_id"
    )
    return (
        order_products.filter(col("product_id").isNotNull())
        .groupBy("order_date", "product_id")
        .agg(
            F.sum("amount").alias("revenue"),
            F.sum("units").alias("units"),
            count("*").alias("order_count"),
        )
        .withColumn("product_rank", row_number().over(rank_window))
        .filter(col("product_rank") <= top_n)
        .select(
            "order_date",
            "product_rank",
            "product_id",
            as_double("revenue"),
            as_double("units"),
            "order_count",
        )
    )


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each order date."""
    return get_top_products_per_day(Book.read(spark, data_dir).order_products)


def rank_products(order_products: DataFrame) -> DataFrame:
    """Rank all products by exact revenue, with their individual and cumulative revenue shares."""
    products = order_products.groupBy("product_id").agg(
        F.sum("amount").alias("revenue"),
        count_distinct("customer_id").alias("customer_count"),
    )
    sort_order = [desc("revenue"), asc_nulls_last("product_id")]
    total = col("total_revenue")
    return walk_in_slices(products, [], sort_order, sums=["revenue"]).select(
        col("position").alias("product_rank"),
        "product_id",
        as_double("revenue"),
        "customer_count",
        ratio(col("revenue"), total).alias("revenue_share"),
        ratio(col("running_revenue"), total).alias("cumulative_share"),
    )


def product_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank and revenue share of every product, for Pareto analysis."""
    return rank_products(Book.read(spark, data_dir).order_products)


def baskets(book: Book) -> tuple[DataFrame, int]:
    """Return the distinct products in each completed order (basket), and the basket count."""
    basket_items = book.order_products.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    checkpointed = checkpoint(basket_items.filter(col("item").isNotNull()))
    return checkpointed, checkpointed.select("basket").distinct().count()


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with their lift."""
    basket_items, basket_count = baskets(Book.read(spark, data_dir))
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(basket_items, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("baskets").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (col("baskets") * float(basket_count) / marginal_product).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 4,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Find bundle candidates: itemsets that meet both ``min_orders`` and ``min_support``."""
    basket_items, basket_count = baskets(Book.read(spark, data_dir))
    threshold = max(min_orders, math.ceil(min_support * basket_count))
    return find_frequent_itemsets(basket_items, threshold, max_size).select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        ratio(col("baskets"), lit(basket_count)).alias("support"),
    )
