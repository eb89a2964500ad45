"""Publish daily revenue and data quality metrics to a reporting database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.functions.money import as_double
from daybook.plans.book import Book
from daybook.plans.daily.backfill import compute_quality_metrics
from daybook.sources.database import Database, Upsert

URL_SETTING = "spark.daybook.reporting.url"
REVENUE_TABLE = "daily_revenue"
REPORT_TABLE = "quality_report"


def publish_revenue(
    raw_orders: DataFrame, raw_items: DataFrame, database: Database
) -> None:
    """Upsert daily revenue computed across all batches, and quality metrics per run date.

    A day is deleted if none of its orders count towards revenue any longer.
    """
    # The widest decimal type that all common databases support.
    decimal_cast = {"total_revenue": col("total_revenue").cast("decimal(31,2)")}
    revenue = Book(raw_orders, raw_items).daily_revenue
    metrics = compute_quality_metrics(Book(raw_orders, raw_items, per_run_date=True))
    database.upsert(
        Upsert(
            REVENUE_TABLE,
            revenue.withColumns(decimal_cast),
            "order_date",
            is_complete=True,
        ),
        Upsert(REPORT_TABLE, metrics.withColumns(decimal_cast), "run_date"),
    )


def publish_revenue_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish to the database at a JDBC ``url`` and return the daily revenue read back from it.

    ``url`` defaults to the ``spark.daybook.reporting.url`` setting. If neither is set, a local
    session does a trial run against an embedded database. ``properties`` holds JDBC connection
    properties, such as the user and password.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    database = (
        Database(spark, url, properties or {}) if url else Database.in_process(spark)
    )
    book = Book.read(spark, data_dir)
    publish_revenue(book.raw_orders, book.raw_items, database)
    published_revenue = database.read(REVENUE_TABLE)
    return published_revenue.select(
        "order_date", as_double("total_revenue"), "orders_count"
    )
