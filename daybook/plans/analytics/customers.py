"""Customer analytics: purchase activity, order frequency and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_diff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    months_between,
    sequence,
    when,
)

from daybook.functions.money import as_double
from daybook.operators.days import month_start
from daybook.plans.book import Book, OrderBook
from daybook.session import checkpoint, new_scratch_path
from daybook.sources.formats import PARQUET

# 2^15 registers keep a sketch within 32 KB and its standard error near 0.6%.
SKETCH_BITS = 15
TRAILING_DAYS = 28


def summarize_customers(order_revenue: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency, revenue and longest gap between order dates.

    Pre-aggregating by customer and day bounds the window, even for a hot key like a walk-in account.
    """
    previous_day = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    customers = checkpoint(
        order_revenue.groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"), F.sum("order_total").alias("revenue"))
        .withColumn("gap", date_diff("order_date", previous_day))
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("orders").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    max_order_date = customers.agg(F.max("last_order_date")).scalar()
    return customers.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        date_diff(max_order_date, "last_order_date").alias("recency_days"),
        "order_count",
        as_double("revenue"),
        "longest_gap_days",
    )


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's completed orders."""
    return summarize_customers(Book.read(spark, data_dir).order_revenue)


def compute_cohort_activity(order_revenue: DataFrame) -> DataFrame:
    """Compute active customers and revenue by first-order month and months elapsed."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = months_between("month", "cohort_month").cast("int")
    activity = (
        order_revenue.groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("order_total").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        as_double("revenue"),
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for monthly cohorts of new customers."""
    return compute_cohort_activity(Book.read(spark, data_dir).order_revenue)


def build_daily_sketches(valid_orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog ``sketch`` of customer IDs per order date."""
    return valid_orders.groupBy("order_date").agg(
        count("*").alias("order_count"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_customers(
    sketches: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct customers per day and over the trailing ``days``, including that day."""
    is_last_day = col("order_date") == col("span_end")
    window_end_dates = sequence("order_date", date_add("order_date", days - 1))
    return (
        sketches.withColumn("span_end", explode(window_end_dates))
        .groupBy("span_end")
        .agg(
            F.max(when(is_last_day, col("order_count"))).alias("order_count"),
            F.max(when(is_last_day, hll_sketch_estimate("sketch"))).alias(
                "day_customers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"customers_{days}_days"
            ),
        )
        .filter(col("order_count").isNotNull())
        .withColumnRenamed("span_end", "order_date")
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate daily and 28-day distinct customers from them."""
    path = (
        f"{output_dir or new_scratch_path(spark, 'sketches')}/daily_customer_sketches"
    )
    sketches = build_daily_sketches(OrderBook.read(spark, data_dir).valid_orders)
    return estimate_distinct_customers(PARQUET.replace(sketches, path))
