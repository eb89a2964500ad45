"""Order state history and status transitions, sequenced by ingestion time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    min_by,
    struct,
    unix_micros,
)

from daybook.functions.money import ratio
from daybook.operators.cleaning import filter_without_pushdown
from daybook.operators.ordered import OrderedScan, compute_exact_medians, scan_by_key
from daybook.operators.skew import find_hot_keys
from daybook.plans.book import OrderBook
from daybook.session import checkpoint, new_scratch_path
from daybook.sources.formats import PARQUET

_MICROS_PER_SECOND = 1_000_000


def get_state_periods(versions: DataFrame, state: Column) -> DataFrame:
    """Collapse an order's consecutive versions with the same ``state`` into periods.

    Each period starts at ``ingested_at``. ``position`` numbers an order's periods; ``next_state``
    and ``next_ingested_at`` describe the following one. Versions with a null key, timestamp or
    state are excluded. On timestamp ties, the first delivered (lowest ``line_id``) is kept.
    """
    key_cols = ["order_id"]
    time_cols = ["ingested_at"]

    def build_periods(df: DataFrame, scan: OrderedScan) -> DataFrame:
        deduped = df.groupBy(*key_cols, *time_cols).agg(
            min_by("state", "line_id").alias("state")
        )
        with_previous = scan(deduped, key_cols, time_cols, neighbours=["state"])
        state_changes = with_previous.filter(
            ~col("state").eqNullSafe(col("previous_state"))
        )
        return scan(
            state_changes.select(deduped.columns),
            key_cols,
            time_cols,
            neighbours=["state", *time_cols],
        )

    states = versions.select(*key_cols, *time_cols, "line_id", state.alias("state"))
    has_required_fields = (
        isnotnull("order_id") & isnotnull("ingested_at") & isnotnull("state")
    )
    return scan_by_key(
        filter_without_pushdown(states, has_required_fields),
        find_hot_keys(versions, key_cols),
        build_periods,
    )


def build_state_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's customer, order date and status."""
    return get_state_periods(
        versions, struct("customer_id", "order_date", "status")
    ).select(
        "order_id",
        col("position").cast("int").alias("version_no"),
        "state.*",
        col("ingested_at").alias("valid_from"),
        col("next_ingested_at").alias("valid_to"),
    )


def order_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``order_history`` table with every order's state history and return it."""
    path = f"{output_dir or new_scratch_path(spark, 'history')}/order_history"
    return PARQUET.replace(
        build_state_history(OrderBook.read(spark, data_dir).versions), path
    )


def summarize_transitions(versions: DataFrame) -> DataFrame:
    """Compute counts and the exact mean and median duration for each status transition."""
    keys = ["from_status", "to_status"]
    duration = unix_micros("next_ingested_at") - unix_micros("ingested_at")
    transitions = checkpoint(
        get_state_periods(versions, col("status"))
        .filter(col("next_state").isNotNull())
        .select(
            "order_id",
            col("state").alias("from_status"),
            col("next_state").alias("to_status"),
            duration.cast("decimal(19,0)").alias("micros"),
        )
    )
    totals = transitions.groupBy(keys).agg(
        count("*").alias("transition_count"),
        count_distinct("order_id").alias("order_count"),
        (ratio(F.sum("micros"), count("*")) / _MICROS_PER_SECOND).alias("mean_seconds"),
    )
    median_seconds = col("median").cast("double") / _MICROS_PER_SECOND
    return totals.join(compute_exact_medians(transitions, keys, "micros"), keys).select(
        *totals.columns, median_seconds.alias("median_seconds")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of order status transitions."""
    return summarize_transitions(OrderBook.read(spark, data_dir).versions)
