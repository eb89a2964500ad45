"""Maintain the current orders table by upserting each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybook.operators.validation import tag_orders
from daybook.operators.versions import version
from daybook.plans.book import OrderBook
from daybook.plans.history.catch_up import apply_new_deliveries
from daybook.session import run_concurrently, new_scratch_path
from daybook.sources.csv_files import ORDERS
from daybook.sources.store import Increment, Store, StoredTable

CURRENT_ORDERS = StoredTable(
    "current_orders",
    """order_id string, customer_id string, order_date date, status string, ingested_at timestamp,
    line_id bigint, first_run_date date, last_run_date date, version_count bigint""",
    keys=("order_id",),
    indexed_by="order_id",
)
KEYLESS_ORDERS = StoredTable(
    "keyless_orders",
    """line_id bigint, customer_id string, order_date date, status string, ingested_at timestamp,
    note string, run_date date, rejection_reason string""",
)


def merge_versions(increment: Increment, versions: DataFrame) -> None:
    """Upsert cleaned versions into the current orders and quarantine those with a null key.

    Existing and incoming rows are ranked by the same precedence, so a stale or replayed version
    cannot overwrite the current one. Only the orders in the delivery are written.
    """
    has_key = col("order_id").isNotNull()
    fields = ("customer_id", "order_date", "status", "ingested_at", "line_id")
    incoming = versions.filter(has_key).select(
        "order_id",
        *fields,
        col("run_date").alias("first_run_date"),
        col("run_date").alias("last_run_date"),
        lit(1).alias("version_count"),
    )
    existing = increment.read(CURRENT_ORDERS, matching=incoming.select("order_id"))
    merged = (
        incoming.unionByName(existing)
        .groupBy("order_id")
        .agg(
            F.min(version(*fields)).alias("winner"),
            F.min("first_run_date").alias("first_run_date"),
            F.max("last_run_date").alias("last_run_date"),
            F.sum("version_count").alias("version_count"),
        )
        .select("*", "winner.*")
    )
    run_concurrently(
        increment.spark,
        lambda: increment.upsert(CURRENT_ORDERS, merged),
        lambda: increment.append(KEYLESS_ORDERS, tag_orders(versions.filter(~has_key))),
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert unprocessed deliveries month by month and return the current orders table."""
    store = Store(spark, store_dir or new_scratch_path(spark, "current-orders"))
    apply_new_deliveries(
        store, merge_versions, {ORDERS: OrderBook.read(spark, data_dir).versions}
    )
    return store.latest().read(CURRENT_ORDERS)
