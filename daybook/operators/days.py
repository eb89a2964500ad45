"""Helpers for time series with one row per calendar day.

A daily series grows with its date range rather than with data volume, so it fits in one partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    sequence,
    trunc,
    when,
)


def ordered_day_window(date_col: str) -> WindowSpec:
    """Return a global ordered window for a series already aggregated to one row per ``date_col``."""
    return Window.orderBy(date_col)


def full_series_window() -> WindowSpec:
    """Return a window whose frame covers the entire daily series."""
    return Window.partitionBy()


def broadcast_days(daily_df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame with at most one narrow row per day. There are only 3.7 million dates."""
    return broadcast(daily_df)


def fill_gaps(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add rows for missing dates between the first and the last, with 0 in every other column."""
    fill_end_date = coalesce(
        date_sub(lead(date_col).over(ordered_day_window(date_col)), 1), date_col
    )
    exploded_df = daily_df.withColumn("_last", fill_end_date).withColumn(
        "_day", explode(sequence(date_col, "_last"))
    )
    is_original = col("_day") == col(date_col)
    metric_cols = [name for name in daily_df.columns if name != date_col]
    return exploded_df.select(
        col("_day").alias(date_col),
        *[
            when(is_original, col(name)).otherwise(0).alias(name)
            for name in metric_cols
        ],
    )


def collect_dates(df: DataFrame, date_col: Column | str = "run_date") -> list[date]:
    """Collect the distinct values of a non-null date column in ascending order."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")
