"""Deduplication of orders to their latest version.

Versions are ranked by ``ingested_at`` descending with nulls last, and ties are broken by the lowest
``line_id``. This is implemented as ``min`` over a struct, so each task partially aggregates before
the shuffle, however many versions an order has, and partial results can be merged later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unix_micros

from daybook.functions.text import named

# DDL for the first field of a ``version`` struct, used in the schemas of tables that store one.
PRECEDENCE_FIELD = "_precedence: struct<age: bigint, line_id: bigint>"

_NULL_TIMESTAMP_AGE = 2**63 - 1


def version_sort_key() -> Column:
    """Return a sort key that puts the latest version of an order first."""
    age = coalesce(-unix_micros("ingested_at"), lit(_NULL_TIMESTAMP_AGE))
    return struct(age.alias("age"), "line_id")


def version(*payload: Column | str) -> Column:
    """Wrap ``payload`` in a sortable struct, so that ``min`` selects the latest version."""
    return struct(version_sort_key().alias("_precedence"), *payload)


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Return the latest full row per key, with ``duplicates_removed`` counting the dropped rows.

    All rows with a null key are treated as versions of the same order.
    """
    payload = [named(name) for name in versions.columns if name not in keys]
    grouped = versions.groupBy(*keys).agg(
        F.min(version(*payload)).alias("_winner"),
        (count("*") - 1).alias("duplicates_removed"),
    )
    latest = col("_winner")
    columns = [
        name if name in keys else latest[name].alias(name) for name in versions.columns
    ]
    return grouped.select(*columns, "duplicates_removed")
