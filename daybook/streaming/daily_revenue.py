"""Incrementally update daily revenue from the order and item streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.cleaning import standardize_items, standardize_orders
from daybook.plans.history.running_revenue import (
    to_item_ledger_entries,
    post_entries,
    read_daily_revenue,
    to_order_ledger_entries,
)
from daybook.session import new_scratch_path
from daybook.sources.store import Store
from daybook.sources.tables import RAW_ITEMS, RAW_ORDERS
from daybook.streaming.sinks import apply_both_to_store, await_queries


def track_revenue(
    raw_orders: DataFrame,
    raw_items: DataFrame,
    state_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply both streams to the stored per-order state and daily revenue.

    A stream-stream join cannot retract emitted rows, but a newer order version must reverse or
    reassign that order's revenue. Each micro-batch is therefore applied as an incremental load.
    """
    order_entries = to_order_ledger_entries(standardize_orders(raw_orders))
    item_entries = to_item_ledger_entries(standardize_items(raw_items))
    return apply_both_to_store(
        order_entries, item_entries, state_dir, post_entries, trigger_interval
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest all new orders and items, and return the stored daily revenue."""
    state_dir = state_dir or new_scratch_path(spark, "streamed-revenue")
    raw_orders = RAW_ORDERS.stream(spark, data_dir)
    raw_items = RAW_ITEMS.stream(spark, data_dir)
    await_queries(track_revenue(raw_orders, raw_items, state_dir))
    return read_daily_revenue(Store(spark, state_dir).latest())
