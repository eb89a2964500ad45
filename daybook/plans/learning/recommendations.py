"""Recommend products that a customer hasn't purchased yet.

Customers are grouped by their most frequently ordered product. Each is recommended the group's most
popular products, followed by the overall best sellers. The cost is linear in the number of
purchases: unlike matrix factorization or item-to-item similarity, this never cross joins customers
with products or generates product pairs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from daybook.operators.ordered import walk_in_slices
from daybook.operators.skew import HotKeys, find_hot_keys, salted_join
from daybook.plans.book import Book
from daybook.session import checkpoint, get_shuffle_partitions

HOLDOUT_START_DATE = date(2025, 3, 1)
CANDIDATES_PER_TASK = 250_000

# Sentinel group key for all customers. It can't collide, as no cleaned product id is empty.
_GLOBAL_GROUP = ""
_PAGE_SIZE = 16


def recommend(purchases: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank ``top_n`` unpurchased products per customer, given one row per order, customer and product.

    ``score`` is the number of buyers in the customer's group, or 0 for a best-seller fallback.
    """
    purchased = checkpoint(
        purchases.groupBy("customer_id", "product_id").agg(count("*").alias("orders"))
    )
    popularity = purchased.groupBy("product_id").agg(count("*").alias("buyers"))
    with_popularity = salted_join(purchased, popularity, ["product_id"])
    customers = checkpoint(
        with_popularity.groupBy("customer_id").agg(
            F.max(struct("orders", "buyers", "product_id"))["product_id"].alias(
                "group"
            ),
            count("*").alias("owned"),
        )
    )
    hot_customers = find_hot_keys(purchased, ["customer_id"])
    group_scores = (
        salted_join(with_popularity, customers, ["customer_id"], hot=hot_customers)
        .groupBy("group", "product_id", "buyers")
        .agg(count("*").cast("double").alias("score"))
    )
    global_scores = popularity.withColumns(
        {"group": lit(_GLOBAL_GROUP), "score": lit(0.0)}
    )
    rank_order = [desc("score"), desc("buyers"), "product_id"]
    rankings = walk_in_slices(
        group_scores.unionByName(global_scores), ["group"], rank_order
    )

    max_candidates = customers.agg(F.sum(2 * (col("owned") + top_n))).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(purchased.sparkSession),
        max_candidates // CANDIDATES_PER_TASK + 1,
    )
    product_rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(*rank_order)
    )
    return (
        _exclude_purchased(
            _generate_candidates(customers, rankings, top_n),
            purchased,
            hot_customers,
            num_partitions,
        )
        .select(
            "customer_id", product_rank.alias("product_rank"), "product_id", "score"
        )
        .filter(col("product_rank") <= top_n)
    )


def recommend_products(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend five products per customer based on purchases before ``holdout_start``."""
    purchases = Book.read(spark, data_dir).order_products.filter(
        col("product_id").isNotNull()
        & (col("largest_quantity") > 0)
        & (col("order_date") < holdout_start)
    )
    return recommend(purchases)


def _generate_candidates(
    customers: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Take enough of each customer's group and global rankings to yield ``top_n`` new products.

    Rankings are joined in pages, so most customers need only one row per ranking.
    """
    max_rank = col("owned") + top_n
    pages = rankings.groupBy(
        "group", ceil(col("position") / _PAGE_SIZE).alias("page")
    ).agg(
        collect_list(struct("position", "product_id", "score", "buyers")).alias(
            "entries"
        )
    )
    customer_groups = customers.withColumn(
        "group", explode(array("group", lit(_GLOBAL_GROUP)))
    )
    customer_pages = customer_groups.withColumn(
        "page", explode(sequence(lit(1), ceil(max_rank / _PAGE_SIZE)))
    )
    return (
        salted_join(customer_pages, pages, ["group", "page"])
        .select("customer_id", "owned", inline("entries"))
        .filter(col("position") <= max_rank)
    )


def _exclude_purchased(
    candidates: DataFrame, purchased: DataFrame, hot_keys: HotKeys, num_partitions: int
) -> DataFrame:
    """Drop already purchased candidates and deduplicate the rest, keeping the highest score.

    Exploding the pages multiplies the row count, which Spark cannot anticipate when it sizes tasks,
    so candidates are repartitioned into ``num_partitions`` before any are held in memory. Only hot
    customers are salted, so the top-N filter for all others can run within a partition.
    """
    keys = ["customer_id", "product_id"]
    purchase_flags = purchased.select(*keys, lit(True).alias("is_owned"))
    return (
        candidates.select(*keys, "score", "buyers")
        .unionByName(purchase_flags, allowMissingColumns=True)
        .withColumn("spread", when(hot_keys.holds_row, col("product_id")))
        .repartition(num_partitions, "customer_id", "spread")
        .groupBy(*keys, "spread")
        .agg(*[F.max(name).alias(name) for name in ("score", "buyers", "is_owned")])
        .filter(isnull("is_owned"))
    )
