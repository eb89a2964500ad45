"""Point-in-time revenue and order backlog as of each run date, plus revenue lineage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    date_add,
    greatest,
    inline,
    least,
    lit,
)

from daybook.functions.money import as_double, null_to_zero
from daybook.operators.days import ordered_day_window
from daybook.operators.revenue import (
    COMPLETED,
    PENDING,
    completed,
    date_if_status,
    aggregate_line_items,
)
from daybook.operators.timeline import build_order_timeline, period_deltas
from daybook.plans.book import Book

OVERDUE_AFTER_DAYS = 7


def restate_revenue(book: Book) -> DataFrame:
    """Compute each run date's changes to the unrounded revenue and order count per order date."""
    timeline = build_order_timeline(
        book.versions, book.items, date_if_status(COMPLETED).alias("date")
    )
    revenue_periods = timeline.filter(
        col("known.date").isNotNull() & (col("line_count") > 0)
    )
    deltas = period_deltas(col("run_date"), col("amount"), orders=1)
    changes = (
        revenue_periods.select(col("known.date").alias("order_date"), inline(deltas))
        .filter(col("run_date").isNotNull())
        .groupBy("run_date", "order_date")
        .agg(
            F.sum("amount").alias("revenue_change"),
            F.sum("orders").alias("orders_change"),
        )
        .filter((col("revenue_change") != 0) | (col("orders_change") != 0))
    )
    running_window = Window.partitionBy("order_date").orderBy("run_date")
    return changes.select(
        "run_date",
        "order_date",
        as_double("revenue_change"),
        "orders_change",
        F.sum("revenue_change")
        .over(running_window)
        .cast("double")
        .alias("revenue_after"),
        F.sum("orders_change").over(running_window).alias("orders_after"),
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each delivery changed the previously known revenue for each order date."""
    return restate_revenue(Book.read(spark, data_dir))


def track_backlog(
    book: Book, overdue_after_days: int = OVERDUE_AFTER_DAYS
) -> DataFrame:
    """Compute the count, overdue count and amount of valid pending orders as of each run date."""
    timeline = build_order_timeline(
        book.versions, book.items, date_if_status(PENDING).alias("date")
    )
    overdue_from = greatest("run_date", date_add("known.date", overdue_after_days + 1))
    deltas = concat(
        period_deltas(col("run_date"), col("amount"), pending=1, overdue=0),
        period_deltas(least(overdue_from, "until"), lit(0), pending=0, overdue=1),
    )
    metrics = ("pending", "overdue", "amount")
    daily_deltas = (
        timeline.filter(col("known.date").isNotNull())
        .select(inline(deltas))
        .filter(col("run_date").isNotNull())
        .unionByName(
            book.run_dates.withColumn("delivered", lit(True)), allowMissingColumns=True
        )
        .groupBy("run_date")
        .agg(
            bool_or("delivered").alias("delivered"),
            *[F.sum(m).alias(m) for m in metrics]
        )
    )
    pending, overdue, amount = (
        null_to_zero(F.sum(name).over(ordered_day_window("run_date")))
        for name in metrics
    )
    totals = daily_deltas.select(
        "run_date",
        "delivered",
        pending.alias("pending_orders"),
        overdue.alias("overdue_orders"),
        amount.cast("double").alias("pending_amount"),
    )
    return totals.filter("delivered").drop("delivered")


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending order backlog and its total amount as of each run date."""
    return track_backlog(Book.read(spark, data_dir))


def compute_revenue_lineage(book: Book) -> DataFrame:
    """Aggregate revenue by order date, run date of the latest order version and item run date."""
    item_totals = aggregate_line_items(
        book.items, ["order_id", col("run_date").alias("item_run_date")]
    )
    return (
        completed(book.join_valid_orders(item_totals))
        .groupBy("order_date", col("run_date").alias("order_run_date"), "item_run_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("order_count"),
            F.sum("amount").cast("double").alias("amount"),
        )
    )


def revenue_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each day's revenue back to its source order and item files."""
    return compute_revenue_lineage(Book.read(spark, data_dir))
