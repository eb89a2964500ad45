"""Root cause analysis and recovery of orphan items, which have no valid parent order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    last,
    lit,
    lower,
    ltrim,
    struct,
    when,
)

from daybook.functions.money import as_double
from daybook.operators.bloom import BloomTable
from daybook.operators.revenue import get_priced_items, aggregate_line_items
from daybook.operators.skew import find_hot_keys, salted_join, prevent_broadcast
from daybook.operators.timeline import build_order_timeline
from daybook.operators.validation import REASON_COLUMN, is_valid_order
from daybook.plans.book import Book
from daybook.session import cached, run_concurrently, new_scratch_path
from daybook.sources.formats import PARQUET


def explain_orphans(book: Book) -> DataFrame:
    """Return the cause, count and total amount of orphan items per order ID."""
    orders = book.orders.select(
        "order_id", "line_id", col(REASON_COLUMN).alias("order_reason")
    )
    is_valid = col("line_id").isNotNull() & col("order_reason").isNull()
    # Both sides are unique by order ID, so a window partition holds only the variants of one ID.
    near_match_id = F.min(when(is_valid, col("order_id"))).over(
        Window.partitionBy(_normalized_order_id())
    )
    orphans = (
        aggregate_line_items(book.items, ["order_id"])
        .join(orders, "order_id", "full")
        .withColumn("look_alike", near_match_id)
        .filter(col("line_count").isNotNull() & ~is_valid)
    )
    cause = (
        when(col("order_id").isNull(), "null_key")
        .when(col("order_reason").isNotNull(), "rejected_order")
        .when(col("look_alike").isNotNull(), "near_match")
        .otherwise("unknown_order")
    )
    return orphans.select(
        "order_id",
        cause.alias("cause"),
        "order_reason",
        when(cause == "near_match", col("look_alike")).alias("suggested_order_id"),
        col("line_count").alias("item_count"),
        as_double("amount"),
    )


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orphan items by cause: null key, corrupted key, rejected order or unknown order."""
    return explain_orphans(Book.read(spark, data_dir))


def retry_orphans(book: Book) -> DataFrame:
    """Return items orphaned in their own batch, with the first run date their order is valid."""
    join_keys = ["order_id", "run_date"]
    valid_status = when(is_valid_order(), col("status")).alias("valid_status")
    known_status = col("known.valid_status")
    release = when(
        known_status.isNotNull(),
        struct(
            col("run_date").alias("released_on"), known_status.alias("order_status")
        ),
    )
    lookahead_window = (
        Window.partitionBy("order_id")
        .orderBy(desc("run_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = build_order_timeline(book.versions, book.items, valid_status).select(
        *join_keys,
        col("delivered.valid_status").alias("status_in_batch"),
        last(release, ignorenulls=True).over(lookahead_window).alias("release"),
    )
    hot_keys = find_hot_keys(book.items, join_keys)
    return (
        salted_join(
            get_priced_items(book.items),
            prevent_broadcast(timeline),
            join_keys,
            "left",
            hot_keys,
        )
        .filter(col("status_in_batch").isNull())
        .select("run_date", "item_id", "order_id", as_double("amount"), "release.*")
    )


def recover_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each batch's orphan items against orders from all other batches.

    Overwrites the ``released_items`` and ``remaining_orphans`` tables and returns their union.
    """
    base_dir = output_dir or new_scratch_path(spark, "orphans")
    retried = retry_orphans(Book.read(spark, data_dir))
    is_released = col("released_on").isNotNull()
    with cached(retried):
        released, remaining = run_concurrently(
            spark,
            lambda: PARQUET.replace(
                retried.filter(is_released), f"{base_dir}/released_items"
            ),
            lambda: PARQUET.replace(
                retried.filter(~is_released), f"{base_dir}/remaining_orphans"
            ),
        )
    return released.unionByName(remaining)


def find_definite_orphans(items: DataFrame, known_keys: BloomTable) -> DataFrame:
    """Return the order IDs in cleaned ``items`` that are definitely absent from ``known_keys``."""

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(
            count("*").alias("item_count"), F.min("run_date").alias("first_run_date")
        )

    item_keys = items.select("order_id", "run_date").dropna()
    if known_keys.fits_broadcast:
        return aggregate_by_order(known_keys.unknown(item_keys, "order_id"))
    return known_keys.unknown(aggregate_by_order(item_keys), "order_id")


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of all order IDs and return the items' order IDs that it rules out."""
    path = f"{output_dir or new_scratch_path(spark, 'screen')}/known_order_keys"
    book = Book.read(spark, data_dir)
    order_ids = book.versions.select("order_id").dropna()
    expected_key_count = order_ids.agg(approx_count_distinct("order_id")).first()[0]
    BloomTable.build(order_ids, "order_id", expected_key_count).save(path)
    return find_definite_orphans(book.items, BloomTable.load(spark, path))


def _normalized_order_id() -> Column:
    """Normalize the order ID's case and leading zeros, which often get altered in transit."""
    return ltrim(lower("order_id"), lit("0"))
