"""Tests for joining group aggregates to each row while spreading skewed keys across partitions."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, spark_partition_id

from daybook.llm.groups import with_group_totals


def test_adds_group_totals_and_spreads_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(9000).withColumn("key", least(floor(col("id") / 2), lit(1500)))
    aggregations = [count("*").alias("size"), F.max("id").alias("last")]
    result_df = with_group_totals(
        df, ["key"], aggregations, "id", having=col("last") > 1
    )
    rows = result_df.select(
        "id", "size", "last", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (i, 2, i | 1) if i < 3000 else (i, 6000, 8999) for i in range(2, 9000)
    ]
    assert max(Counter(row.task for row in rows if row.size > 2).values()) < 3000
