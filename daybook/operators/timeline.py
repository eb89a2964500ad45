"""Point-in-time state of each order as of each run date.

Computes the state after every batch in one pass, instead of rerunning the daily rules per run date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lead, lit, struct

from daybook.functions.money import negate_amount, null_to_zero
from daybook.operators.revenue import aggregate_line_items
from daybook.operators.versions import version


def build_order_timeline(
    versions: DataFrame, items: DataFrame, *payload: Column | str
) -> DataFrame:
    """Return a row per order and run date on which a version or an item with valid values arrived.

    ``delivered`` holds the ``payload`` of that day's latest version, and ``known`` that of the
    latest version to date. ``line_count`` and ``amount`` are running totals over the items. A row
    is valid from ``run_date`` to ``until`` (exclusive), which is null in an order's last row.

    Both inputs are pre-aggregated to one row per order and day to bound the window partition size.
    """
    keys = ["order_id", "run_date"]
    has_key = col("order_id").isNotNull()
    daily_latest = (
        versions.filter(has_key)
        .groupBy(*keys)
        .agg(F.min(version(*payload)).alias("delivered"))
    )
    order_window = Window.partitionBy("order_id").orderBy("run_date")
    cumulative_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_latest.join(
        aggregate_line_items(items.filter(has_key), keys), keys, "full"
    ).select(
        *keys,
        lead("run_date").over(order_window).alias("until"),
        "delivered",
        F.min("delivered").over(cumulative_window).alias("known"),
        null_to_zero(F.sum("line_count").over(cumulative_window)).alias("line_count"),
        null_to_zero(F.sum("amount").over(cumulative_window)).alias("amount"),
    )


def period_deltas(start: Column, amount: Column, **counts: int) -> Column:
    """Convert a timeline row to two deltas: add its metrics at ``start``, subtract at ``until``.

    Summing the deltas up to a ``run_date`` gives the total of the periods active on that day. The
    second delta has a null ``run_date`` if the period is open-ended.
    """

    def build_delta(run_date: Column, signed_amount: Column, sign: int) -> Column:
        signed_counts = [
            lit(sign * count).alias(name) for name, count in counts.items()
        ]
        return struct(
            run_date.alias("run_date"), signed_amount.alias("amount"), *signed_counts
        )

    return array(
        build_delta(start, amount, 1),
        build_delta(col("until"), negate_amount(amount), -1),
    )
