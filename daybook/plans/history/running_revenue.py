"""Maintain the daily revenue table incrementally, without reprocessing earlier deliveries."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct, when

from daybook.functions.money import (
    AMOUNT_TYPE,
    add_amounts,
    line_amount,
    negate_amount,
    round_to_cents,
)
from daybook.operators.revenue import COMPLETED, date_if_status
from daybook.operators.skew import prevent_broadcast
from daybook.operators.versions import PRECEDENCE_FIELD, version
from daybook.plans.book import Book
from daybook.plans.history.catch_up import apply_new_deliveries, load_month
from daybook.session import create_empty_df, new_scratch_path
from daybook.sources.csv_files import ITEMS, ORDERS
from daybook.sources.outputs import REVENUE_SCHEMA
from daybook.sources.store import Increment, Snapshot, Store, StoredTable

# One row per order ID seen in an order or an item. ``winner.earns_on`` is the order date if the
# latest version is valid and completed. ``amount`` sums the items with valid values, and is null if
# there are none. The ``previous_`` columns hold both values from before the row's last update.
ORDER_LEDGER = StoredTable(
    "order_accounts",
    f"""order_id string, winner struct<{PRECEDENCE_FIELD}, earns_on: date>, amount {AMOUNT_TYPE},
    previous_earns_on date, previous_amount {AMOUNT_TYPE}""",
    keys=("order_id",),
    indexed_by="order_id",
)
DAILY_REVENUE = StoredTable(
    "daily_revenue",
    f"order_date date, exact_revenue {AMOUNT_TYPE}, orders_count bigint",
)


def to_order_ledger_entries(versions: DataFrame) -> DataFrame:
    """Project cleaned order versions to the columns needed by the order ledger."""
    candidate = version(date_if_status(COMPLETED).alias("earns_on"))
    return versions.select("order_id", candidate.alias("winner"), "run_date")


def to_item_ledger_entries(items: DataFrame) -> DataFrame:
    """Project cleaned items to the columns needed by the order ledger."""
    return items.select("order_id", line_amount().alias("amount"), "run_date")


def post_entries(increment: Increment, versions: DataFrame, items: DataFrame) -> None:
    """Upsert the affected ledger rows and apply the resulting deltas to the daily revenue table.

    Amounts of items that arrive before their order are kept in the ledger until it arrives. Daily
    totals are stored unrounded, so rounding errors never accumulate.
    """
    latest_versions = versions.groupBy("order_id").agg(
        F.min("winner").alias("new_winner")
    )
    amounts = items.groupBy("order_id").agg(F.sum("amount").alias("new_amount"))
    affected_keys = versions.select("order_id").union(items.select("order_id"))
    existing = increment.read(ORDER_LEDGER, matching=affected_keys)
    amount = col("amount")
    new_amount = col("new_amount")
    has_items = amount.isNotNull() | new_amount.isNotNull()
    ledger_updates = (
        latest_versions.join(amounts, "order_id", "full")
        .filter(col("order_id").isNotNull())
        .join(prevent_broadcast(existing), "order_id", "left")
        .select(
            "order_id",
            least("winner", "new_winner").alias("winner"),
            when(has_items, add_amounts(amount, new_amount)).alias("amount"),
            col("winner.earns_on").alias("previous_earns_on"),
            amount.alias("previous_amount"),
        )
    )
    upserted = increment.upsert(ORDER_LEDGER, ledger_updates)

    addition = _revenue_delta("winner.earns_on", amount, 1)
    retraction = _revenue_delta(
        "previous_earns_on", negate_amount(col("previous_amount")), -1
    )
    daily_totals = (
        upserted.select(inline(array(addition, retraction)))
        .dropna()
        .unionByName(increment.read(DAILY_REVENUE))
        .groupBy("order_date")
        .agg(*[F.sum(name).alias(name) for name in ("exact_revenue", "orders_count")])
    )
    increment.replace(DAILY_REVENUE, daily_totals.filter(col("orders_count") > 0))


def read_daily_revenue(snapshot: Snapshot) -> DataFrame:
    """Read daily revenue from a snapshot, rounded to cents."""
    return snapshot.read(DAILY_REVENUE).select(
        "order_date",
        round_to_cents("exact_revenue").cast("double").alias("total_revenue"),
        "orders_count",
    )


def get_month_end_snapshots(store: Store) -> dict[date, Snapshot]:
    """Return the last snapshot per load month. Late files count toward the latest loaded month."""
    return {load_month(snapshot): snapshot for snapshot in store.history()}


def incremental_daily_revenue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed deliveries and return daily revenue as of the end of each load month."""
    store = Store(spark, store_dir or new_scratch_path(spark, "running-revenue"))
    book = Book.read(spark, data_dir)
    entries = {
        ORDERS: to_order_ledger_entries(book.versions),
        ITEMS: to_item_ledger_entries(book.items),
    }
    apply_new_deliveries(store, post_entries, entries)
    month_end_dfs = [
        read_daily_revenue(snapshot).withColumn("load_month", lit(month))
        for month, snapshot in get_month_end_snapshots(store).items()
    ]
    empty_df = create_empty_df(spark, f"load_month date, {REVENUE_SCHEMA}")
    return reduce(DataFrame.unionByName, month_end_dfs, empty_df)


def _revenue_delta(date_col: str, amount: Column, order_count_delta: int) -> Column:
    return struct(
        col(date_col).alias("order_date"),
        amount.alias("exact_revenue"),
        lit(order_count_delta).alias("orders_count"),
    )
