"""Alerts for pending orders that are neither completed nor cancelled in time.

A late-arriving version can move the start of the pending period earlier, changing which settlement
ends it. All settlement times are therefore retained, as table rows rather than as a list in
per-order state.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.cleaning import standardize_orders
from daybook.operators.revenue import CANCELLED, COMPLETED, PENDING
from daybook.operators.skew import salted_join
from daybook.session import run_concurrently, new_scratch_path
from daybook.sources.store import Increment, Store, StoredTable
from daybook.sources.tables import RAW_ORDERS
from daybook.streaming.sinks import apply_to_store, await_queries

STALL_TIMEOUT = timedelta(hours=72)

EVENT_TIME_CLOCK = StoredTable("clock", "now timestamp")
SETTLEMENTS = StoredTable(
    "settlements", "order_id string, ingested_at timestamp", indexed_by="order_id"
)
# ``due`` is the deadline in epoch microseconds, or null once the event-time clock has passed it.
PENDING_PERIODS = StoredTable(
    "waits",
    """order_id string, pending_since timestamp, deadline timestamp, settled_at timestamp,
    is_stalled boolean, was_stalled boolean, due bigint""",
    keys=("order_id",),
    indexed_by="order_id",
)
STALLED_ORDERS = StoredTable(
    "stalled_orders",
    "order_id string, pending_since timestamp, deadline timestamp, settled_at timestamp",
    keys=("order_id",),
)


def update_alerts(increment: Increment, versions: DataFrame) -> None:
    """Update alerts for orders that have new versions or whose deadline has just passed."""
    versions = versions.dropna(subset=["order_id", "ingested_at"])
    status = col("status")
    ingested_at = col("ingested_at")
    previous_clock_df = increment.read(EVENT_TIME_CLOCK)
    max_event_time_df = previous_clock_df.union(versions.select(ingested_at)).agg(
        F.max("now").alias("now")
    )
    new_settlements_df = versions.filter(status.isin(COMPLETED, CANCELLED))
    clock_df, _ = run_concurrently(
        increment.spark,
        lambda: increment.replace(EVENT_TIME_CLOCK, max_event_time_df),
        lambda: increment.append(SETTLEMENTS, new_settlements_df),
    )
    clock_micros = clock_df.select(
        unix_micros(previous_clock_df.scalar()), unix_micros("now")
    ).first()
    previous_micros, current_micros = (
        lit(value).cast("bigint") for value in clock_micros
    )
    now = timestamp_micros(current_micros)

    # Literal bounds are pushed down to the scan, which skips files whose deadlines have all passed.
    newly_due_df = increment.read_all_versions(PENDING_PERIODS).filter(
        col("due").between(previous_micros, current_micros)
    )
    affected_keys_df = versions.select("order_id").union(
        newly_due_df.select("order_id")
    )
    pending_df = versions.filter(status == PENDING).select(
        "order_id", ingested_at.alias("pending_since")
    )
    periods_df = (
        increment.read(PENDING_PERIODS, matching=affected_keys_df)
        .unionByName(pending_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.min("pending_since").alias("pending_since"),
            F.max("is_stalled").alias("was_stalled"),
        )
    )
    first_settlements_df = (
        salted_join(
            increment.read(SETTLEMENTS, matching=affected_keys_df),
            periods_df,
            ["order_id"],
        )
        .filter(ingested_at >= col("pending_since"))
        .groupBy("order_id")
        .agg(F.min(ingested_at).alias("settled_at"))
    )
    deadline = col("deadline")
    flagged_df = (
        periods_df.join(first_settlements_df, "order_id", "left")
        .withColumn("deadline", _add_elapsed_time("pending_since", STALL_TIMEOUT))
        .withColumn("is_stalled", coalesce("settled_at", now) > deadline)
        .withColumn("due", when(deadline >= now, unix_micros(deadline)))
    )
    upserted_df = increment.upsert(PENDING_PERIODS, flagged_df)
    alerts_df = upserted_df.filter(col("is_stalled") | col("was_stalled"))
    increment.upsert(STALLED_ORDERS, alerts_df, remove_if=~col("is_stalled"))


def track_stalled_orders(
    raw_orders: DataFrame, state_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``stalled_orders``, using the latest ``ingested_at`` seen as the current time."""
    versions = standardize_orders(raw_orders).select(
        "order_id", "status", "ingested_at"
    )
    return apply_to_store(versions, state_dir, update_alerts, trigger_interval)


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all new order versions and return the orders that were pending for over 72 hours."""
    state_dir = state_dir or new_scratch_path(spark, "stalled-orders")
    await_queries(track_stalled_orders(RAW_ORDERS.stream(spark, data_dir), state_dir))
    return Store(spark, state_dir).latest().read(STALLED_ORDERS)


def _add_elapsed_time(timestamp_col: str, duration: timedelta) -> Column:
    """Add a fixed duration. Interval arithmetic would be affected by the session time zone's DST."""
    return timestamp_micros(
        unix_micros(timestamp_col) + duration // timedelta(microseconds=1)
    )
