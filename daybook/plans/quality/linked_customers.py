"""Link customer ids that likely identify one customer because they appear on the same order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from daybook.operators.components import connected_components
from daybook.operators.skew import salted_join, prevent_broadcast
from daybook.plans.book import OrderBook
from daybook.session import checkpoint


def link_customers(versions: DataFrame) -> DataFrame:
    """Map each customer id to the smallest id connected to it through shared orders.

    Each customer id in an order's versions gets an edge to the smallest of them, which connects
    them without generating all pairs.
    """
    order_customers = checkpoint(
        versions.select("order_id", "customer_id").dropna().distinct()
    )
    shared_orders = (
        order_customers.groupBy("order_id")
        .agg(F.min("customer_id").alias("smallest"), count("*").alias("customers"))
        .filter(col("customers") > 1)
    )
    edges = salted_join(order_customers, prevent_broadcast(shared_orders), ["order_id"])
    components = connected_components(edges.select("customer_id", "smallest"))

    sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    members = salted_join(components, sizes, ["root"]).unionByName(
        sizes.withColumn("node", col("root"))
    )
    customers = order_customers.select("customer_id").distinct()
    return customers.join(members, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("root", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def linked_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are linked by shared orders, directly or transitively."""
    return link_customers(OrderBook.read(spark, data_dir).versions)
