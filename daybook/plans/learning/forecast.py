"""Forecast daily revenue as a weekday seasonal profile multiplied by a linear trend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    date_sub,
    lit,
    median,
    regr_intercept,
    regr_slope,
    weekday,
    when,
)

from daybook.functions.money import ratio
from daybook.operators.days import fill_gaps, full_series_window
from daybook.plans.book import Book

HOLDOUT_DAYS = 14
BASELINE_DAYS = 28
# The trend fit excludes days more than this many median absolute deviations from the median level.
OUTLIER_DEVIATIONS = 4


def backtest_forecast(
    daily_revenue: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast the holdout period from earlier days, alongside actuals and a trailing-mean baseline.

    The seasonal profile is each weekday's median revenue. The trend is a least-squares fit to
    deseasonalized revenue, excluding outliers such as sales events and missing files. The result is
    empty unless the series also covers the full baseline period.
    """
    series_window = full_series_window()
    weekday_window = Window.partitionBy(weekday("order_date"))
    # Day 0 is the last day of the training period.
    train_end_date = date_sub(F.max("order_date").over(series_window), holdout_days)
    day, level = col("day"), col("level")
    train_revenue = when(day <= 0, col("actual_revenue"))
    recent_revenue = when(day.between(1 - BASELINE_DAYS, 0), col("total_revenue"))
    inliers = when(
        col("deviation") <= OUTLIER_DEVIATIONS * col("usual_deviation"), level
    )
    trend = regr_intercept(inliers, day).over(series_window) + day * regr_slope(
        inliers, day
    ).over(series_window)
    return (
        fill_gaps(daily_revenue, "order_date")
        .withColumn("actual_revenue", col("total_revenue").cast("double"))
        .withColumn("day", date_diff("order_date", train_end_date))
        .withColumn("profile", median(train_revenue).over(weekday_window))
        .withColumn("level", ratio(train_revenue, col("profile")))
        .withColumn("deviation", F.abs(level - median(level).over(series_window)))
        .withColumn("usual_deviation", median("deviation").over(series_window))
        .select(
            "order_date",
            "actual_revenue",
            (
                F.sum(recent_revenue).over(series_window).cast("double") / BASELINE_DAYS
            ).alias("baseline_revenue"),
            (col("profile") * coalesce(trend, lit(1))).alias("forecast_revenue"),
            (
                (day > 0) & (count(recent_revenue).over(series_window) == BASELINE_DAYS)
            ).alias("is_forecast"),
        )
        .filter("is_forecast")
        .drop("is_forecast")
    )


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily revenue forecast on the last 14 days."""
    return backtest_forecast(Book.read(spark, data_dir).daily_revenue)
