"""Maintain the latest version of each order from a stream of order versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.cleaning import standardize_orders
from daybook.operators.validation import tag_orders
from daybook.operators.versions import get_latest_versions
from daybook.session import new_scratch_path
from daybook.sources.store import Store, StoredTable
from daybook.sources.tables import RAW_ORDERS
from daybook.streaming.sinks import (
    append_to_files,
    await_queries,
    state_on_disk,
    upsert_to_store,
)

LATEST_ORDERS = StoredTable(
    "latest_orders",
    """order_id string, line_id bigint, customer_id string, order_date date, status string,
    ingested_at timestamp, rejection_reason string""",
    keys=("order_id",),
)
KEYLESS_ORDERS = "keyless_orders"


def track_latest_orders(
    raw_orders: DataFrame, state_dir: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert into ``latest_orders``, and append versions with a null key to ``keyless_orders``.

    The batch deduplication logic is an aggregation, so it runs unchanged on the stream,
    and each micro-batch updates only the orders it contains.
    """
    versions_df = standardize_orders(raw_orders)
    has_key = col("order_id").isNotNull()
    keyed_df = versions_df.filter(has_key).select(
        "order_id", "line_id", "customer_id", "order_date", "status", "ingested_at"
    )
    latest_df = tag_orders(get_latest_versions(keyed_df))
    with state_on_disk(raw_orders.sparkSession):
        upsert_query = upsert_to_store(
            latest_df, state_dir, LATEST_ORDERS, trigger_interval
        )
    null_key_df = tag_orders(versions_df.filter(~has_key))
    return [
        upsert_query,
        append_to_files(null_key_df, state_dir, KEYLESS_ORDERS, trigger_interval),
    ]


def stream_latest_orders(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest all new versions and return the latest per order, with any rejection reason."""
    state_dir = state_dir or new_scratch_path(spark, "latest-orders")
    await_queries(*track_latest_orders(RAW_ORDERS.stream(spark, data_dir), state_dir))
    return Store(spark, state_dir).latest().read(LATEST_ORDERS)
