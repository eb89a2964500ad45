"""Publish revenue only from batches that pass their data quality checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.operators.days import collect_dates
from daybook.plans.book import Book
from daybook.plans.daily.backfill import compute_quality_metrics
from daybook.plans.quality.monitoring import THRESHOLDS, build_alerts
from daybook.session import new_scratch_path
from daybook.sources.outputs import REVENUE_SCHEMA
from daybook.sources.store import Store, StoredTable

PUBLISHED_REVENUE = StoredTable("published_revenue", REVENUE_SCHEMA)
HELD_BATCHES = StoredTable(
    "held_batches",
    """run_date date, metric string, affected_rows bigint, input_rows bigint, rate double,
    threshold double""",
)


def publish_gated_revenue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    thresholds: Mapping[str, float] = THRESHOLDS,
) -> DataFrame:
    """Exclude batches that trigger an alert and publish the combined revenue of the rest.

    The alert and revenue tables are overwritten in a single commit. Returns the published daily
    revenue alongside the ungated values computed from all batches.
    """
    store = Store(spark, store_dir or new_scratch_path(spark, "gated"))
    book = Book.read(spark, data_dir)
    metrics = compute_quality_metrics(
        Book(book.raw_orders, book.raw_items, per_run_date=True)
    )
    with store.increment() as transaction:
        alerts = transaction.replace(HELD_BATCHES, build_alerts(metrics, thresholds))
        passes_checks = ~col("run_date").isin(collect_dates(alerts))
        gated_book = Book(
            book.raw_orders.filter(passes_checks), book.raw_items.filter(passes_checks)
        )
        transaction.replace(PUBLISHED_REVENUE, gated_book.daily_revenue)
    ungated = book.daily_revenue.select(
        "order_date",
        col("total_revenue").cast("double").alias("ungated_revenue"),
        col("orders_count").alias("ungated_orders"),
    )
    return store.latest().read(PUBLISHED_REVENUE).join(ungated, "order_date", "full")
