"""Data quality monitoring: threshold alerts, volume anomalies and arrival lag."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    date_diff,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from daybook.functions.money import ratio
from daybook.operators.days import collect_dates, fill_gaps
from daybook.operators.revenue import aggregate_line_items
from daybook.operators.skew import prevent_broadcast
from daybook.operators.validation import is_valid_order
from daybook.operators.versions import version
from daybook.plans.book import Book, union_sources
from daybook.plans.daily.backfill import compute_quality_metrics
from daybook.session import checkpoint, new_scratch_path
from daybook.sources.csv_files import ITEMS, ORDERS
from daybook.sources.formats import JSON

# Maximum allowed rate for each metric, as a fraction of its table's input rows.
THRESHOLDS = {
    "duplicate_orders": 0.35,
    "rejected_orders": 0.10,
    "rejected_items": 0.30,
    "orphan_items": 0.25,
}
BASELINE_LAGS = (7, 14, 21, 28)
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5


def build_alerts(
    metrics: DataFrame, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Return one alert per batch for each empty input or rate strictly above its threshold."""
    checks = [
        _rate_check(metric, threshold) for metric, threshold in thresholds.items()
    ]
    checks += [_presence_check("orders"), _presence_check("items")]
    return (
        metrics.select("run_date", inline(array(*checks)))
        .filter("raised")
        .select(
            "run_date",
            "metric",
            "affected_rows",
            "input_rows",
            ratio(col("affected_rows"), col("input_rows")).alias("rate"),
            "threshold",
        )
    )


def quality_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Check each batch, overwrite its alerts in the log in ``output_dir``, and return the log."""
    log_path = f"{output_dir or new_scratch_path(spark, 'alerts')}/quality_alerts.json"
    metrics = checkpoint(
        compute_quality_metrics(Book.read(spark, data_dir, per_run_date=True))
    )
    alerts = build_alerts(metrics, thresholds)
    JSON.replace_run_dates(alerts, log_path, collect_dates(metrics))
    return JSON.read(spark, log_path, alerts.schema)


def compare_volumes(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Compare each table's daily row count with the same-weekday median of the prior four weeks."""
    combined = union_sources(
        raw_orders.select("run_date"), raw_items.select("run_date")
    )
    daily_counts = combined.groupBy("run_date").agg(
        *[
            count_if(col("source_table") == table).alias(table)
            for table in (ORDERS, ITEMS)
        ]
    )
    series = fill_gaps(daily_counts, "run_date").unpivot(
        "run_date", [ORDERS, ITEMS], "source_table", "row_count"
    )
    window = Window.partitionBy("source_table").orderBy("run_date")
    lagged_counts = [F.lag("row_count", lag).over(window) for lag in BASELINE_LAGS]
    trimmed_sum = sum(lagged_counts) - least(*lagged_counts) - greatest(*lagged_counts)
    signal = (
        when(col("row_count") == 0, "missing")
        .when(col("ratio") < LOW_VOLUME_RATIO, "low")
        .when(col("ratio") > HIGH_VOLUME_RATIO, "high")
        .otherwise("normal")
    )
    return (
        series.select(
            "source_table", "run_date", "row_count", (trimmed_sum / 2).alias("baseline")
        )
        .withColumn("ratio", ratio(col("row_count"), col("baseline")))
        .withColumn("signal", signal)
    )


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts with a signal that flags missing or duplicated files."""
    book = Book.read(spark, data_dir)
    return compare_volumes(book.raw_orders, book.raw_items)


def measure_arrival_lags(book: Book) -> DataFrame:
    """Count valid orders and items by the number of days from order date to first arrival."""

    def build_arrival(table: str, arrival_date: Column, line_count: Column) -> Column:
        fields = {
            "source_table": lit(table),
            "came_on": arrival_date,
            "line_count": line_count,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    valid_date = when(is_valid_order(), col("order_date")).alias("order_date")
    orders = book.versions.groupBy("order_id").agg(
        F.min(version(valid_date))["order_date"].alias("order_date"),
        build_arrival(ORDERS, F.min("run_date"), lit(1).cast("bigint")).alias("order"),
    )
    # The collected list is bounded: each order has at most one entry per run date.
    items = (
        aggregate_line_items(book.items, ["order_id", "run_date"])
        .groupBy("order_id")
        .agg(
            collect_list(
                build_arrival(ITEMS, col("run_date"), col("line_count"))
            ).alias("items")
        )
    )
    lags = (
        orders.filter(col("order_date").isNotNull())
        .join(prevent_broadcast(items), "order_id", "left")
        .select(
            "order_date", inline(concat(array("order"), coalesce("items", array())))
        )
        .groupBy("source_table", date_diff("came_on", "order_date").alias("lag_days"))
        .agg(F.sum("line_count").alias("row_count"))
    )
    window = Window.partitionBy("source_table")
    share = F.sum("row_count").over(window.orderBy("lag_days")) / F.sum(
        "row_count"
    ).over(window)
    return lags.withColumn("cumulative_share", share)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival lag distribution, which indicates when a day can be finalized."""
    return measure_arrival_lags(Book.read(spark, data_dir))


def _rate_check(metric: str, threshold: float) -> Column:
    affected_rows = col(metric)
    input_rows = col("input_orders" if metric.endswith("_orders") else "input_items")
    failed = affected_rows > input_rows * Decimal(str(threshold))
    return _build_check_result(failed, metric, affected_rows, input_rows, threshold)


def _presence_check(table: str) -> Column:
    input_rows = col(f"input_{table}")
    return _build_check_result(
        input_rows == 0, f"no_{table}", input_rows, input_rows, None
    )


def _build_check_result(
    failed: Column,
    metric: str,
    affected_rows: Column,
    input_rows: Column,
    threshold: float | None,
) -> Column:
    return struct(
        failed.alias("raised"),
        lit(metric).alias("metric"),
        affected_rows.alias("affected_rows"),
        input_rows.alias("input_rows"),
        lit(threshold).cast("double").alias("threshold"),
    )
