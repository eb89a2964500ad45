"""Flag rows that have an event with the same key within a time tolerance, without a range join.

Time is split into buckets as wide as the tolerance. An event in a row's own bucket always matches.
Only the last event of the previous bucket and the first event of the next bucket need checking.
Each row therefore joins to one aggregate, regardless of how many events and rows share its key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    unix_micros,
    when,
)

from daybook.operators.skew import salted_join


def time_spans(
    events_df: DataFrame, keys: Sequence[str], time_col: str, tolerance: timedelta
) -> DataFrame:
    """Return the ``first`` and ``last`` event time per key and bucket (``slot``), in microseconds."""
    return events_df.groupBy(*keys, _slot(time_col, tolerance).alias("slot")).agg(
        F.min(unix_micros(time_col)).alias("first"),
        F.max(unix_micros(time_col)).alias("last"),
    )


def mark_near(
    df: DataFrame,
    spans_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add ``is_near``: whether an event occurs at most ``tolerance`` before or after ``time_col``.

    ``spans_df`` can be any union of ``time_spans`` results computed with the same tolerance.
    """
    event_bucket = col("slot")
    target_bucket = col("_slot")
    tolerance_us = _to_microseconds(tolerance)
    coverage_df = (
        spans_df.withColumn(
            "_slot", explode(array(event_bucket - 1, event_bucket, event_bucket + 1))
        )
        .groupBy(*keys, "_slot")
        .agg(
            F.max(
                when(event_bucket <= target_bucket, col("last") + tolerance_us)
            ).alias("_covered_until"),
            F.min(
                when(event_bucket > target_bucket, col("first") - tolerance_us)
            ).alias("_covered_from"),
        )
    )
    timestamp_us = unix_micros(time_col)
    is_near = (timestamp_us <= col("_covered_until")) | (
        timestamp_us >= col("_covered_from")
    )
    bucketed_df = df.withColumn("_slot", _slot(time_col, tolerance))
    return salted_join(bucketed_df, coverage_df, [*keys, "_slot"], "left").select(
        *df.columns, coalesce(is_near, lit(False)).alias("is_near")
    )


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _slot(time_col: str, tolerance: timedelta) -> Column:
    timestamp_us = unix_micros(time_col)
    width_us = lit(_to_microseconds(tolerance))
    return call_function("div", timestamp_us - pmod(timestamp_us, width_us), width_us)
