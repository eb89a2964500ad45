"""Build the data quality report, which accounts for every row in a batch.

Revenue and the report are derived from the same small summary, so they always cover the same rows.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    when,
)

from daybook.functions.money import line_amount, null_to_zero, round_to_cents
from daybook.functions.text import named
from daybook.operators.revenue import COMPLETED, date_if_status
from daybook.operators.validation import (
    INVALID_UNIT_PRICE,
    NULL_QUANTITY,
    ORDER_REASONS,
    ORPHAN_ITEM,
    REASON_COLUMN,
    tag_item_values,
)

_TABLE_COUNTS_TYPE = "struct<orders: bigint, order_items: bigint>"
REPORT_SCHEMA = f"""
    run_date date, pipeline_start_time string, pipeline_end_time string,
    input {_TABLE_COUNTS_TYPE}, duplicates {_TABLE_COUNTS_TYPE}, rejected {_TABLE_COUNTS_TYPE},
    orphan_items bigint, valid {_TABLE_COUNTS_TYPE},
    rejection_reasons struct<orders: map<string, bigint>, order_items: map<string, bigint>>,
    output struct<
        daily_revenue_rows: bigint, total_revenue: decimal(38,2), total_orders_count: bigint
    >
"""

# Maps each report section with per-table counts to its flat metric columns.
_SECTIONS = {
    "input": {"orders": "input_orders", "order_items": "input_items"},
    "duplicates": {"orders": "duplicate_orders", "order_items": "duplicate_items"},
    "rejected": {"orders": "rejected_orders", "order_items": "rejected_items"},
    "valid": {"orders": "valid_orders", "order_items": "valid_items"},
}
# Maps each table's rejection reasons to the flat metric columns that count them.
REASON_METRICS = {
    "orders": {reason: reason for reason in ORDER_REASONS},
    "order_items": {
        NULL_QUANTITY: NULL_QUANTITY,
        INVALID_UNIT_PRICE: INVALID_UNIT_PRICE,
        ORPHAN_ITEM: "orphan_items",
    },
}
OUTPUT_METRICS = ("daily_revenue_rows", "total_revenue", "total_orders_count")


def compute_order_stats(
    tagged_orders_df: DataFrame, items_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either input, with the order's validation result and item counts.

    ``tagged_orders_df`` holds the latest version of each order. The full row of a rejected order is
    kept in ``rejected_order``.
    """
    reason = col(REASON_COLUMN)
    item_counts_df = (
        tag_item_values(items_df)
        .groupBy(*keys)
        .agg(
            count_if(reason == NULL_QUANTITY).alias(NULL_QUANTITY),
            count_if(reason == INVALID_UNIT_PRICE).alias(INVALID_UNIT_PRICE),
            count_if(reason.isNull()).alias("line_count"),
            F.sum(line_amount()).alias("amount"),
        )
    )
    order_struct = struct(*map(named, tagged_orders_df.columns))
    validation_df = tagged_orders_df.select(
        *keys,
        "duplicates_removed",
        REASON_COLUMN,
        reason.isNull().alias("is_valid"),
        date_if_status(COMPLETED).alias("completed_on"),
        when(reason.isNotNull(), order_struct).alias("rejected_order"),
    )
    return validation_df.join(item_counts_df, list(keys), "full").fillna(
        False, ["is_valid"]
    )


def summarize_batches(
    order_stats_df: DataFrame, batch_keys: Sequence[str]
) -> DataFrame:
    """Aggregate row counts by batch and ``order_date``, which is null for non-revenue rows."""
    is_valid = col("is_valid")
    line_count = col("line_count")
    revenue_date = when(line_count > 0, col("completed_on"))
    return order_stats_df.groupBy(*batch_keys, revenue_date.alias("order_date")).agg(
        F.sum("duplicates_removed").alias("duplicate_orders"),
        count_if(is_valid).alias("valid_orders"),
        *[count_if(col(REASON_COLUMN) == name).alias(name) for name in ORDER_REASONS],
        *[F.sum(name).alias(name) for name in (NULL_QUANTITY, INVALID_UNIT_PRICE)],
        F.sum(when(is_valid, line_count)).alias("valid_items"),
        F.sum(when(~is_valid, line_count)).alias("orphan_items"),
        round_to_cents(F.sum("amount")).alias("amount"),
    )


def batch_revenue(summary_df: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Return the rounded daily revenue for each batch."""
    return summary_df.filter(col("order_date").isNotNull()).select(
        *batch_keys,
        "order_date",
        col("amount").alias("total_revenue"),
        col("valid_orders").alias("orders_count"),
    )


def compute_batch_metrics(
    summary_df: DataFrame, batch_keys: Sequence[str]
) -> DataFrame:
    """Return one flat row of metrics per batch, with missing values defaulting to 0."""
    count_cols = summary_df.drop(*batch_keys, "order_date", "amount").columns
    has_revenue = col("order_date").isNotNull()
    metrics_df = summary_df.groupBy(*batch_keys).agg(
        *[null_to_zero(F.sum(name)).alias(name) for name in count_cols],
        lit(0).cast("bigint").alias("duplicate_items"),
        F.count("order_date").alias("daily_revenue_rows"),
        null_to_zero(F.sum(when(has_revenue, col("amount")))).alias("total_revenue"),
        null_to_zero(F.sum(when(has_revenue, col("valid_orders")))).alias(
            "total_orders_count"
        ),
    )
    totals = {}
    for table, reasons in REASON_METRICS.items():
        rejected_count = sum(map(col, reasons.values()))
        non_rejected_count = col(_SECTIONS["valid"][table]) + col(
            _SECTIONS["duplicates"][table]
        )
        totals[_SECTIONS["rejected"][table]] = rejected_count
        totals[_SECTIONS["input"][table]] = rejected_count + non_rejected_count
    return metrics_df.withColumns(totals)


def nest_report(metrics_df: DataFrame, started_at: datetime) -> DataFrame:
    """Build the nested report from flat metrics, using the current time as the run's end time."""
    sections = {
        section: struct(
            *[col(name).alias(table) for table, name in names.items()]
        ).alias(section)
        for section, names in _SECTIONS.items()
    }
    reason_cols = [
        _histogram(names).alias(table) for table, names in REASON_METRICS.items()
    ]
    return metrics_df.select(
        "run_date",
        _format_utc_timestamp(started_at).alias("pipeline_start_time"),
        _format_utc_timestamp(datetime.now(timezone.utc)).alias("pipeline_end_time"),
        sections["input"],
        sections["duplicates"],
        sections["rejected"],
        "orphan_items",
        sections["valid"],
        struct(*reason_cols).alias("rejection_reasons"),
        struct(*OUTPUT_METRICS).alias("output"),
    )


def flatten_report(report_df: DataFrame) -> DataFrame:
    """Flatten nested reports into metric columns, with 0 for absent rejection reasons."""
    count_cols = [
        col(section)[table].alias(name)
        for section, names in _SECTIONS.items()
        for table, name in names.items()
    ]
    reason_cols = [
        null_to_zero(col("rejection_reasons")[table][reason]).alias(name)
        for table, names in REASON_METRICS.items()
        for reason, name in names.items()
    ]
    flat_df = report_df.select("run_date", *count_cols, *reason_cols, "output.*")
    return flat_df.withColumn("total_revenue", col("total_revenue").cast("double"))


def _histogram(reason_metrics: Mapping[str, str]) -> Column:
    counts = map_from_arrays(lit(list(reason_metrics)), array(*reason_metrics.values()))
    return map_filter(counts, lambda _, count: count > 0)


def _format_utc_timestamp(timestamp: datetime) -> Column:
    return lit(timestamp.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
