"""Recovery of rows quarantined only because of locale-specific date or number formats."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, regexp_replace, when

from daybook.functions.money import AMOUNT_TYPE, line_amount
from daybook.functions.parsing import Parser, parse_date, parse_number
from daybook.operators.cleaning import ITEM_PARSERS, ORDER_PARSERS, standardize
from daybook.operators.revenue import COMPLETED
from daybook.operators.skew import salted_join, prevent_broadcast
from daybook.operators.validation import (
    ORPHAN_ITEM,
    REASON_COLUMN,
    tag_item_values,
    tag_orders,
)
from daybook.operators.versions import get_latest_versions
from daybook.plans.book import Book, union_sources
from daybook.session import cached, run_concurrently, new_scratch_path, scratch_table
from daybook.sources.formats import PARQUET


def parse_day_first(text: Column) -> Column:
    """Parse a date like ``parse_date``, also accepting ``DD/MM/YYYY``."""
    return parse_date(regexp_replace(text, r"\A(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1"))


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number like ``parse_number``, also accepting one decimal comma between digits."""
    return parse_number(regexp_replace(text, r"\A([+-]?\d++),(\d++)\z", "$1.$2"))


ORDER_REPAIRS = {"order_date": parse_day_first}
ITEM_REPAIRS = {"quantity": parse_decimal_comma, "unit_price": parse_decimal_comma}


def repair_rejects(book: Book) -> tuple[DataFrame, DataFrame]:
    """Return rejected orders and items with repaired values, ``old_reason`` and ``new_reason``.

    Deduplication keeps the same versions as before. Repairing an order releases its orphan items.
    """
    old_reason = col("old_reason")
    new_reason = col("new_reason")
    versions = _parse_with_and_without_repairs(
        book.raw_orders, ORDER_PARSERS, ORDER_REPAIRS
    )
    validated = _validate_before_and_after_repair(
        get_latest_versions(versions), tag_orders, ORDER_REPAIRS
    )
    orders = scratch_table(validated, "repaired-orders")
    was_valid = old_reason.isNull().alias("was_valid")
    valid_orders = orders.filter(new_reason.isNull()).select(
        "order_id", "status", was_valid
    )

    items = _parse_with_and_without_repairs(book.raw_items, ITEM_PARSERS, ITEM_REPAIRS)
    items = _validate_before_and_after_repair(items, tag_item_values, ITEM_REPAIRS)
    reasons = {
        "old_reason": coalesce(
            old_reason, when(~col("was_valid").eqNullSafe(True), ORPHAN_ITEM)
        ),
        "new_reason": coalesce(new_reason, when(isnull("was_valid"), ORPHAN_ITEM)),
    }
    is_recognized = new_reason.isNull() & (col("status") == COMPLETED)
    items = (
        salted_join(
            items,
            prevent_broadcast(valid_orders),
            ["order_id"],
            "left",
            book.hot_orders,
        )
        .withColumns(reasons)
        .withColumn(
            "recovered_amount", when(is_recognized, line_amount()).cast(AMOUNT_TYPE)
        )
        .drop("status", "was_valid")
    )
    return orders.filter(old_reason.isNotNull()), items.filter(old_reason.isNotNull())


def repair_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair day-first dates and decimal commas, writing released and remaining rows separately."""
    output_dir = output_dir or new_scratch_path(spark, "repairs")

    def write_results(df: DataFrame, name: str) -> DataFrame:
        is_released = isnull("new_reason")
        with cached(df):
            released = PARQUET.replace(
                df.filter(is_released), f"{output_dir}/released_{name}"
            )
            remaining = PARQUET.replace(
                df.filter(~is_released), f"{output_dir}/remaining_{name}"
            )
        return released.union(remaining)

    orders, items = repair_rejects(Book.read(spark, data_dir))
    results = run_concurrently(
        spark,
        lambda: write_results(orders, "orders"),
        lambda: write_results(items, "items"),
    )
    keys = ["source_table", "run_date", "order_id", "item_id"]
    return union_sources(*results).select(
        *keys, "old_reason", "new_reason", "recovered_amount"
    )


def _parse_with_and_without_repairs(
    raw_df: DataFrame, parsers: Mapping[str, Parser], repairs: Mapping[str, Parser]
) -> DataFrame:
    """Standardize rows with repairs applied, keeping the unrepaired values in ``old_`` columns."""
    with_originals = raw_df.withColumns({f"old_{name}": col(name) for name in repairs})
    original_parsers = {f"old_{name}": parsers[name] for name in repairs}
    return standardize(with_originals, {**parsers, **original_parsers, **repairs})


def _validate_before_and_after_repair(
    df: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    repairs: Mapping[str, Parser],
) -> DataFrame:
    pairs = [(name, f"old_{name}") for name in repairs]
    swapped_cols = {
        name: col(other) for pair in pairs for name, other in (pair, pair[::-1])
    }
    before = validate(df.withColumns(swapped_cols)).withColumnRenamed(
        REASON_COLUMN, "old_reason"
    )
    after = validate(before.withColumns(swapped_cols)).withColumnRenamed(
        REASON_COLUMN, "new_reason"
    )
    return after.drop(*dict(pairs).values())
