"""Deterministic, fixed-size uniform sampling per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    ln,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per key without replacement, adding ``sample_no`` and ``population``.

    Each row gets an exponentially distributed arrival time from a hash of its content and the seed.
    The earliest rows are selected, so the result is independent of partitioning and row order.
    Duplicate rows need independent draws: of n copies, the j-th arrives Exp(n - j + 1) after the
    previous one, and only the first ``sample_size`` can be selected. Spark applies the top-k limit
    within each task before the shuffle. Keys must not be null.
    """
    distinct_df = df.groupBy(df.columns).agg(count("*").alias("copies"))
    populations_df = distinct_df.groupBy(*keys).agg(F.sum("copies").alias("population"))

    def draw_interarrival_time(copy_index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64("content", copy_index), 11) + 1) / float(
            2**53
        )
        return -ln(uniform) / (col("copies") - copy_index + 1)

    arrival_time = aggregate(
        sequence(lit(1), "copy"),
        lit(0.0),
        lambda acc, j: acc + draw_interarrival_time(j),
    )
    arrival_window = Window.partitionBy(*keys).orderBy("arrival", *df.columns)
    return (
        distinct_df.withColumn(
            "content", xxhash64(lit(seed), to_json(struct(*df.columns)))
        )
        .withColumn(
            "copy", explode(sequence(lit(1), least("copies", lit(sample_size))))
        )
        .withColumn("arrival", arrival_time)
        .select(*df.columns, row_number().over(arrival_window).alias("sample_no"))
        .filter(col("sample_no") <= sample_size)
        .join(populations_df, list(keys))
    )
