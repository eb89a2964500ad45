"""Revenue rollups, trends and order value quantiles by time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    percentile_approx,
    trunc,
    when,
)

from daybook.functions.money import as_double, ratio, round_to_cents
from daybook.operators.days import ordered_day_window, fill_gaps, month_start
from daybook.plans.book import Book

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an estimate is at most the month's order count divided by this value.
QUANTILE_ACCURACY = 2_000


def roll_up(order_revenue: DataFrame) -> DataFrame:
    """Aggregate revenue, orders, distinct customers and average order value at four time grains."""
    period_starts = {
        "day": col("order_date"),
        "week": trunc("order_date", "week"),
        "month": month_start("order_date"),
        "total": lit(None).cast("date"),
    }
    revenue = F.sum("order_total")
    order_count = count("*")
    return (
        order_revenue.withColumns(period_starts)
        .unpivot(
            ["customer_id", "order_total"], list(period_starts), "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            round_to_cents(revenue).cast("double").alias("total_revenue"),
            order_count.alias("orders_count"),
            count_distinct("customer_id").alias("customer_count"),
            ratio(revenue, order_count).alias("average_order_value"),
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly, monthly and total revenue, each rounded once from the exact sum."""
    return roll_up(Book.read(spark, data_dir).order_revenue)


def add_trends(daily_revenue: DataFrame) -> DataFrame:
    """Fill date gaps and add a 7-day moving average, month-to-date total and week-on-week ratio."""
    revenue = col("total_revenue")
    day_window = ordered_day_window("order_date")
    week_window = day_window.rowsBetween(-6, Window.currentRow)
    month_window = Window.partitionBy(month_start("order_date")).orderBy("order_date")
    week_total = when(
        count("*").over(week_window) == 7, F.sum(revenue).over(week_window)
    )
    return fill_gaps(daily_revenue, "order_date").select(
        "order_date",
        as_double("total_revenue"),
        "orders_count",
        (week_total.cast("double") / 7).alias("trailing_7_day_mean"),
        F.sum(revenue).over(month_window).cast("double").alias("month_to_date"),
        ratio(revenue, lag(revenue, 7).over(day_window)).alias("week_on_week"),
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series for dashboards."""
    return add_trends(Book.read(spark, data_dir).daily_revenue)


def monthly_quantiles(order_revenue: DataFrame) -> DataFrame:
    """Compute approximate quantiles of order totals per month using mergeable summaries."""
    estimates = percentile_approx(
        col("order_total").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return order_revenue.groupBy(month_start("order_date").alias("order_month")).agg(
        count("*").alias("order_count"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order value for each month."""
    return monthly_quantiles(Book.read(spark, data_dir).order_revenue)
