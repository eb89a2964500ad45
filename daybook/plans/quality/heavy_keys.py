"""Detect heavy-hitter keys in the input, such as placeholder ids and standing orders."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

from daybook.plans.book import Book

HEAVY_KEY_THRESHOLD = 0.01
_MERGE_GROUPS = 256


def find_heavy_keys(
    keys_df: DataFrame, threshold: float = HEAVY_KEY_THRESHOLD
) -> DataFrame:
    """Return each ``key_value`` whose share of its ``key_column`` is about ``threshold`` or more.

    Only frequent-items sketches are shuffled, and they are merged in two stages so that no single
    task receives them all. With m counters, the count error is at most 3.5 / m of the rows. m is
    chosen to limit this to 1/8 of the threshold, and the reporting cutoff is 3/4 of the threshold.
    Every value that reaches the threshold is therefore reported, and none below half of it.
    """
    num_counters = lit(math.ceil(28 / threshold))
    sketch = call_function("approx_top_k_accumulate", col("key_value"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / threshold))
    )
    return (
        keys_df.filter(col("key_value").isNotNull())
        .groupBy("key_column", (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("key_column")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "key_column",
            inline(top_k).alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * threshold))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in about 1% or more of rows: order and product ids in items, customer ids in orders."""
    book = Book.read(spark, data_dir)
    item_keys = book.items.unpivot(
        [], ["order_id", "product_id"], "key_column", "key_value"
    )
    order_keys = book.versions.unpivot([], ["customer_id"], "key_column", "key_value")
    return find_heavy_keys(item_keys.unionByName(order_keys))
