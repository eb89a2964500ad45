"""Decimal arithmetic for monetary amounts.

Amounts remain exact decimals until reporting, so sums are deterministic regardless of
partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, lit, when

AMOUNT_TYPE = "decimal(38,12)"

# Spark reduces the scale by one when adding precision-38 decimals. Precision 37 preserves it.
_ADDEND_TYPE = "decimal(37,12)"


def line_amount() -> Column:
    """Return unrounded quantity * unit price; null if and only if the item fails a value rule."""
    price = col("unit_price")
    return when(price > 0, col("quantity") * price)


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places using half-even (banker's) rounding."""
    return bround(amount, 2)


def add_amounts(left: Column, right: Column) -> Column:
    """Add two amounts without precision loss, treating null as zero."""
    return null_to_zero(left.cast(_ADDEND_TYPE)) + null_to_zero(
        right.cast(_ADDEND_TYPE)
    )


def negate_amount(amount: Column) -> Column:
    """Negate an amount without precision loss. Spark's unary minus keeps only 34 digits."""
    return 0 - amount.cast(_ADDEND_TYPE)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def as_double(name: str) -> Column:
    """Cast an exact numeric column to double for reporting, preserving its name."""
    return col(name).cast("double").alias(name)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
