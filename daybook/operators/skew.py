"""Utilities for handling data skew, so that a hot key does not overload a single task.

Aggregations need no special handling, as Spark partially aggregates before the shuffle.
Row-preserving joins and per-key windows do: adaptive query execution (AQE) never splits a window
partition, nor a join whose other side has just been aggregated on the join key.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from daybook.session import checkpoint, get_shuffle_partitions

HOT_KEY_ROWS = 5_000
HOT_KEY_PARTITION_FRACTION = 0.25
SAMPLE_FRACTION = 0.01
MAX_BROADCAST_BYTES = 64 * 2**20

# The random suffix avoids collisions with the caller's column names.
SALT_COLUMN = f"_salt_{uuid.uuid4().hex}"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's most frequent keys. They affect partitioning only, never results."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...]

    @property
    def holds_row(self) -> Column:
        """Whether a row has a hot key. Null keys are treated like any other key."""
        return xxhash64(*self.columns).isin(*self.hashes)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into regular rows and hot-key rows (``None`` if there are no hot keys).

        Regular rows are repartitioned by key, so subsequent per-key windows and aggregations
        share a single shuffle. Hot-key rows keep their existing partitioning.
        """
        if not self.hashes:
            return df.repartition(*self.columns), None
        is_hot = self.holds_row
        return df.filter(~is_hot).repartition(*self.columns), df.filter(is_hot)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys that would fill ``HOT_KEY_PARTITION_FRACTION`` of an average shuffle partition.

    This threshold allows at most four hot keys per partition for any input. Counts are estimated
    from a sample, and keys with fewer than about ``HOT_KEY_ROWS`` rows are not worth splitting.
    """
    key_counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys).alias("hash"))
        .count()
    )
    avg_rows = key_counts.agg(F.sum("count")).scalar() / get_shuffle_partitions(
        df.sparkSession
    )
    threshold = greatest(
        avg_rows * HOT_KEY_PARTITION_FRACTION, lit(HOT_KEY_ROWS * SAMPLE_FRACTION)
    )
    hot_keys = key_counts.filter(col("count") >= threshold).collect()
    return HotKeys(tuple(keys), tuple(sorted(row.hash for row in hot_keys)))


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a join side that grows with the input data.

    Spark estimates its size from the compressed input files, which is about ten times too low.
    """
    return df.hint("merge")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a large ``df`` to a lookup ``table`` with few rows per key, salting the hot keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``hot`` if the hot keys are
    known; otherwise detecting them takes an extra scan of ``df``.

    The salt is derived from the source partition ID. Unlike a row hash it also distributes
    identical rows, and unlike a random number it is stable across task retries.
    """
    hot = hot or find_hot_keys(df, keys)
    if not hot.hashes:
        return df.join(table, list(keys), how)
    num_salts = when(hot.holds_row, get_shuffle_partitions(df.sparkSession)).otherwise(
        1
    )
    salted = df.withColumn(SALT_COLUMN, spark_partition_id() % num_salts)
    replicated = table.withColumn(SALT_COLUMN, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def fits_broadcast(table: DataFrame) -> bool:
    """Measure ``table`` and return whether it is small enough to broadcast."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) < MAX_BROADCAST_BYTES


def adaptive_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that is usually small but has no size limit.

    The table is checkpointed and measured first. If it is small enough, it is broadcast to avoid
    shuffling ``df``; otherwise this falls back to ``salted_join``.
    """
    checkpointed = checkpoint(table)
    if fits_broadcast(checkpointed):
        return df.join(broadcast(checkpointed), list(keys), how)
    return salted_join(df, prevent_broadcast(checkpointed), keys, how)
