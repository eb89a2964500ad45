"""Audits of the staging models. They are independent, and violations never fail a job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, trim, when

from daybook.functions.money import null_to_zero
from daybook.operators.validation import first_failure, item_value_rules, order_rules
from daybook.plans.models.staging import (
    stg_order_items,
    stg_orders,
    filter_nonblank_keys,
)
from daybook.sources.tables import RAW_ORDERS


def run_audits(staged_orders: DataFrame, staged_items: DataFrame) -> DataFrame:
    """Run all four audits in a single pass over each input and return one row of counts."""
    orders = staged_orders.groupBy("order_id").agg(
        count("*").alias("copies"), _count_null_violations()
    )
    items = staged_items.groupBy("order_id").agg(
        count("*").alias("items"), _count_invalid_items()
    )
    orphan_count = when(col("copies").isNull(), col("items"))
    return orders.join(items, "order_id", "full").agg(
        null_to_zero(F.sum("orders_null_violations")).alias("orders_null_violations"),
        count_if(col("copies") > 1).alias("duplicate_order_keys"),
        null_to_zero(F.sum("invalid_items")).alias("invalid_items"),
        null_to_zero(F.sum(orphan_count)).alias("orphan_items"),
    )


def staging_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged orders with null fields or duplicate keys, and invalid or orphan staged items."""
    return run_audits(stg_orders(spark, data_dir), stg_order_items(spark, data_dir))


def check_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged orders that lack a required field."""
    return stg_orders(spark, data_dir).agg(_count_null_violations())


def check_invalid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged items with a null quantity or a null or non-positive price."""
    return stg_order_items(spark, data_dir).agg(_count_invalid_items())


def check_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged items with no matching staged order. Invalid orders count as matches."""
    return staging_audits(spark, data_dir).select("orphan_items")


def find_duplicate_keys(raw_orders: DataFrame) -> DataFrame:
    """Return duplicate order ids, trimmed as in staging, with their row and batch counts."""
    return (
        filter_nonblank_keys(raw_orders)
        .groupBy(trim("order_id").alias("order_id"))
        .agg(count("*").alias("cnt"), count_distinct("run_date").alias("batch_count"))
        .filter(col("cnt") > 1)
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ids that occur more than once in the raw data, before deduplication."""
    return find_duplicate_keys(RAW_ORDERS.read(spark, data_dir))


def _count_null_violations() -> Column:
    return count(first_failure(order_rules())).alias("orders_null_violations")


def _count_invalid_items() -> Column:
    return count(first_failure(item_value_rules())).alias("invalid_items")
