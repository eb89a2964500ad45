"""Add group-level aggregates to every row, using salting to handle skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from daybook.operators.skew import SALT_COLUMN, prevent_broadcast
from daybook.session import get_shuffle_partitions

MAX_SALTS = 1024


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping only groups that satisfy ``having``.

    A window function would process each group in a single task. This uses a regular aggregation
    instead, which is partially computed before the shuffle. Rows are salted by the ``spread_by``
    column, and each group's aggregates are replicated only to the salts its rows use, so replicas
    never outnumber rows. Keys must not be null.
    """
    num_salts = min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    salted = df.withColumn(
        SALT_COLUMN, pmod(xxhash64(spread_by), lit(num_salts)).cast("smallint")
    )
    groups = salted.groupBy(*keys).agg(
        *aggregates, collect_set(SALT_COLUMN).alias(SALT_COLUMN)
    )
    filtered = groups if having is None else groups.filter(having)
    replicated = filtered.withColumn(SALT_COLUMN, explode(SALT_COLUMN))
    return salted.join(prevent_broadcast(replicated), [*keys, SALT_COLUMN]).drop(
        SALT_COLUMN
    )
