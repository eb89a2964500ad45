"""Validation rules, and helpers for splitting rows into valid and rejected sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from daybook.functions.text import named
from daybook.operators.skew import salted_join, adaptive_join, prevent_broadcast

# Maps each rejection reason to its failure condition. Rules are evaluated in order.
Rules = Mapping[str, Column]

REASON_COLUMN = "rejection_reason"
REQUIRED_ORDER_FIELDS = ("order_id", "customer_id", "order_date", "status")
ORDER_REASONS = tuple(f"null_{field}" for field in REQUIRED_ORDER_FIELDS)
CHECKED_ITEM_FIELDS = ("order_id", "quantity", "unit_price")
NULL_QUANTITY = "null_quantity"
INVALID_UNIT_PRICE = "invalid_unit_price"
ORPHAN_ITEM = "orphan_item"

_IS_MATCHED_COLUMN = "_is_listed"


def order_rules() -> Rules:
    """Return not-null rules for order ID, customer, date and status. ``ingested_at`` is optional."""
    return {
        reason: col(field).isNull()
        for reason, field in zip(ORDER_REASONS, REQUIRED_ORDER_FIELDS)
    }


def item_value_rules() -> Rules:
    """Return rules requiring a quantity (zero or negative is allowed) and a positive unit price."""
    return {
        NULL_QUANTITY: col("quantity").isNull(),
        INVALID_UNIT_PRICE: coalesce(col("unit_price") <= 0, lit(True)),
    }


def first_failure(rules: Rules) -> Column:
    """Return the rejection reason of the first failed rule, or null for a valid row."""
    return coalesce(*_failure_reasons(rules))


def all_failures(rules: Rules) -> Column:
    """Return all rejection reasons joined by ``+``, or an empty string for a valid row."""
    return concat_ws("+", *_failure_reasons(rules))


def is_valid_order() -> Column:
    """Return whether a cleaned order version passes all rules."""
    return first_failure(order_rules()).isNull()


def tag_orders(orders: DataFrame) -> DataFrame:
    """Add ``rejection_reason`` to cleaned orders."""
    return orders.withColumn(REASON_COLUMN, first_failure(order_rules()))


def tag_item_values(items: DataFrame) -> DataFrame:
    """Add ``rejection_reason`` to cleaned items without checking for a parent order."""
    return items.withColumn(REASON_COLUMN, first_failure(item_value_rules()))


def tag_items(
    items: DataFrame, valid_orders: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Add ``rejection_reason`` to cleaned items, checking values and then referential integrity.

    ``valid_orders`` must have one row per key. Order status is ignored, and null keys never match.
    """
    order_keys = prevent_broadcast(
        valid_orders.select(*keys, lit(True).alias(_IS_MATCHED_COLUMN))
    )
    return _tag_joined(
        items, salted_join(items, order_keys, keys, "left"), isnull(_IS_MATCHED_COLUMN)
    )


def tag_items_by_orphan_keys(items: DataFrame, orphan_keys: DataFrame) -> DataFrame:
    """Tag items like ``tag_items``, given the distinct keys that have no valid order.

    There are far fewer orphan keys than valid keys, so a broadcast join can often avoid a shuffle.
    """
    flagged_keys = orphan_keys.withColumn(_IS_MATCHED_COLUMN, lit(True))
    joined = adaptive_join(items, flagged_keys, orphan_keys.columns, "left")
    return _tag_joined(items, joined, isnull("order_id") | col(_IS_MATCHED_COLUMN))


def filter_valid_rows(tagged: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the rejection reason column."""
    return tagged.filter(col(REASON_COLUMN).isNull()).drop(REASON_COLUMN)


def filter_rejected_rows(tagged: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return tagged.filter(col(REASON_COLUMN).isNotNull())


def _tag_joined(items: DataFrame, joined: DataFrame, is_orphan: Column) -> DataFrame:
    reason = first_failure({**item_value_rules(), ORPHAN_ITEM: is_orphan})
    return joined.select(*map(named, items.columns), reason.alias(REASON_COLUMN))


def _failure_reasons(rules: Rules) -> list[Column]:
    return [when(condition, reason) for reason, condition in rules.items()]
