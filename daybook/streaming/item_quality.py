"""Validate a stream of items with row-level checks, without joining to their orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, window
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.money import line_amount, null_to_zero
from daybook.operators.cleaning import standardize_items, filter_without_pushdown
from daybook.operators.validation import (
    INVALID_UNIT_PRICE,
    NULL_QUANTITY,
    REASON_COLUMN,
    tag_item_values,
)
from daybook.session import new_scratch_path
from daybook.sources.formats import PARQUET
from daybook.sources.store import Store, StoredTable
from daybook.sources.tables import RAW_ITEMS
from daybook.streaming.sinks import append_to_files, await_queries, upsert_to_store

ACCEPTED_ITEMS = "accepted_items"
QUARANTINED_ITEMS = "quarantined_items"
ROUTED_SCHEMA = """run_date date, item_id string, order_id string, product_id string,
    quantity decimal(18,6), unit_price decimal(18,6), ingested_at timestamp,
    rejection_reason string"""

QUALITY_WINDOWS = StoredTable(
    "quality_windows",
    """window_start timestamp, window_end timestamp, item_count bigint, null_quantity bigint,
    invalid_unit_price bigint, reject_rate double, accepted_amount double""",
    keys=("window_start",),
)


def route_items(
    raw_items: DataFrame, state_dir: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append each cleaned item to either ``accepted_items`` or ``quarantined_items``."""
    tagged_df = tag_item_values(standardize_items(raw_items))
    routes = {
        ACCEPTED_ITEMS: filter_without_pushdown(tagged_df, isnull(REASON_COLUMN)).drop(
            REASON_COLUMN
        ),
        QUARANTINED_ITEMS: filter_without_pushdown(tagged_df, isnotnull(REASON_COLUMN)),
    }
    return [
        append_to_files(df, state_dir, name, trigger_interval)
        for name, df in routes.items()
    ]


def stream_item_quarantine(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Route all new items and return the union of accepted and quarantined items."""
    state_dir = state_dir or new_scratch_path(spark, "item-routing")
    await_queries(*route_items(RAW_ITEMS.stream(spark, data_dir), state_dir))
    accepted_df = PARQUET.read(spark, f"{state_dir}/{ACCEPTED_ITEMS}", ROUTED_SCHEMA)
    return accepted_df.union(
        PARQUET.read(spark, f"{state_dir}/{QUARANTINED_ITEMS}", ROUTED_SCHEMA)
    )


def monitor_items(
    raw_items: DataFrame,
    state_dir: str,
    trigger_interval: str | None = None,
    window_duration: str = "6 hours",
    slide_duration: str = "3 hours",
) -> StreamingQuery:
    """Upsert metrics into ``quality_windows``. State is one row per window at any data volume."""
    reason = col(REASON_COLUMN)
    metrics_df = (
        tag_item_values(standardize_items(raw_items))
        .select("ingested_at", reason, line_amount().alias("amount"))
        .groupBy(window("ingested_at", window_duration, slide_duration))
        .agg(
            count("*").alias("item_count"),
            count_if(reason == NULL_QUANTITY).alias(NULL_QUANTITY),
            count_if(reason == INVALID_UNIT_PRICE).alias(INVALID_UNIT_PRICE),
            (count(reason) / count("*")).alias("reject_rate"),
            null_to_zero(F.sum("amount")).cast("double").alias("accepted_amount"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return upsert_to_store(metrics_df, state_dir, QUALITY_WINDOWS, trigger_interval)


def stream_quality_windows(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return counts of invalid item values over six-hour sliding windows of ingestion time."""
    state_dir = state_dir or new_scratch_path(spark, "quality-windows")
    await_queries(monitor_items(RAW_ITEMS.stream(spark, data_dir), state_dir))
    return Store(spark, state_dir).latest().read(QUALITY_WINDOWS)
