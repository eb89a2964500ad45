"""Detect items with no version of their order ingested within 24 hours before or after them.

A stream-stream outer join requires a watermark, which would drop late rows. Instead, an item
without a match is recorded immediately and deleted if a matching version arrives, however late.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.money import line_amount
from daybook.operators.cleaning import standardize_items, standardize_orders
from daybook.operators.proximity import mark_near, time_spans
from daybook.session import new_scratch_path
from daybook.sources.store import Increment, Store, StoredTable
from daybook.sources.tables import RAW_ITEMS, RAW_ORDERS
from daybook.streaming.sinks import apply_both_to_store, await_queries

MATCH_TOLERANCE = timedelta(hours=24)

ORDER_TIMES = StoredTable(
    "order_times",
    "order_id string, slot bigint, first bigint, last bigint",
    indexed_by="order_id",
)
UNMATCHED_ITEMS = StoredTable(
    "unmatched_items",
    """arrival bigint, row_number bigint, run_date date, item_id string, order_id string,
    ingested_at timestamp, amount double""",
    keys=("arrival", "row_number"),
    indexed_by="order_id",
)


def match_items(increment: Increment, versions: DataFrame, items: DataFrame) -> None:
    """Match new items to orders and recheck unmatched items whose order has new versions."""
    join_keys = ["order_id"]
    timestamp_col = "ingested_at"
    new_spans_df = increment.append(
        ORDER_TIMES,
        time_spans(versions.dropna(), join_keys, timestamp_col, MATCH_TOLERANCE),
    )
    all_spans_df = increment.read(
        ORDER_TIMES, matching=versions.select(join_keys).union(items.select(join_keys))
    )

    unmatched_df = increment.read(
        UNMATCHED_ITEMS, matching=new_spans_df.select(join_keys)
    )
    candidates_df = unmatched_df.unionByName(
        items.dropna(subset=[timestamp_col, "amount"]), allowMissingColumns=True
    )
    flagged_df = mark_near(
        candidates_df, all_spans_df, join_keys, timestamp_col, MATCH_TOLERANCE
    )

    # The only changes are inserts of new unmatched items and deletes of stored items that now match.
    changes_df = flagged_df.filter(
        col("arrival").isNotNull() == col("is_near")
    ).withColumns(
        {
            "arrival": coalesce("arrival", lit(increment.number)),
            "row_number": coalesce("row_number", monotonically_increasing_id()),
        }
    )
    increment.upsert(UNMATCHED_ITEMS, changes_df, remove_if=col("is_near"))


def track_unmatched_items(
    raw_orders: DataFrame,
    raw_items: DataFrame,
    state_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``unmatched_items``. Both valid and invalid order versions count as matches."""
    versions = standardize_orders(raw_orders).select("order_id", "ingested_at")
    amount = line_amount().cast("double").alias("amount")
    items = standardize_items(raw_items).select(
        "run_date", "item_id", "order_id", "ingested_at", amount
    )
    return apply_both_to_store(
        versions, items, state_dir, match_items, trigger_interval
    )


def stream_unmatched_items(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Process all new orders and items and return the items that are still unmatched."""
    state_dir = state_dir or new_scratch_path(spark, "unmatched-items")
    raw_orders = RAW_ORDERS.stream(spark, data_dir)
    raw_items = RAW_ITEMS.stream(spark, data_dir)
    await_queries(track_unmatched_items(raw_orders, raw_items, state_dir))
    return (
        Store(spark, state_dir)
        .latest()
        .read(UNMATCHED_ITEMS)
        .drop(*UNMATCHED_ITEMS.keys)
    )
