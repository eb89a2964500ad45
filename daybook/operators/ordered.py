"""Row numbers, running totals, lag/lead values and medians for groups of any size.

A window function processes each group in a single task. ``walk_in_slices`` computes the same columns
for groups too large for one task, including a single group that spans the whole table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from daybook.functions.money import add_amounts, null_to_zero
from daybook.operators.skew import HotKeys
from daybook.session import checkpoint

OrderedScan = Callable[..., DataFrame]

_SLICE_COLUMN = "_slice"


def walk(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Compute window columns for each group, sorted by ``order``, which must have no ties.

    Adds a 1-based ``position``; ``running_x`` and ``total_x`` for each ``x`` in ``sums``;
    and ``previous_x`` and ``next_x`` for each ``x`` in ``neighbours``.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {"position": row_number().over(window).cast("bigint")}
    for name in sums:
        window_cols[f"running_{name}"] = F.sum(name).over(running_window)
        window_cols[f"total_{name}"] = F.sum(name).over(full_window)
    for name in neighbours:
        window_cols[f"previous_{name}"] = lag(name).over(window)
        window_cols[f"next_{name}"] = lead(name).over(window)
    return rows.withColumns(window_cols)


def walk_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Compute the same columns as ``walk`` without requiring a group to fit in one task.

    Range partitioning splits the sorted rows into evenly sized slices. Window columns are computed
    per slice, then adjusted using aggregates from the group's other slices.
    """
    sliced_df = rows.repartitionByRange(*keys, *order).withColumn(
        _SLICE_COLUMN,
        struct(struct(*keys).alias("group"), spark_partition_id().alias("number")),
    )
    # Range boundaries are sampled, so checkpoint the result before it is read twice.
    windowed_df = checkpoint(walk(sliced_df, [_SLICE_COLUMN], order, sums, neighbours))

    adjusted_cols = {"position": col("position") + null_to_zero("_rows_before")}
    for name in sums:
        is_decimal = isinstance(rows.schema[name].dataType, DecimalType)
        add = (
            add_amounts
            if is_decimal
            else lambda local_sum, offset: local_sum + null_to_zero(offset)
        )
        adjusted_cols[f"running_{name}"] = add(
            col(f"running_{name}"), col(f"_before_{name}")
        )
        adjusted_cols[f"total_{name}"] = coalesce(f"_total_{name}", f"total_{name}")
    for name in neighbours:
        for side, boundary in (("previous", lit(1)), ("next", col("_rows"))):
            adjacent_value = when(col("position") == boundary, col(f"_{side}_{name}"))
            adjusted_cols[f"{side}_{name}"] = adjacent_value.otherwise(
                col(f"{side}_{name}")
            )

    # Only a partition's first and last groups can span partitions, so this has at most two rows each.
    boundaries_df = broadcast(
        _compute_slice_boundary_state(windowed_df, sums, neighbours)
    )
    return (
        windowed_df.join(boundaries_df, _SLICE_COLUMN, "left")
        .withColumns(adjusted_cols)
        .drop(*boundaries_df.columns)
    )


def scan_by_key(
    rows: DataFrame,
    hot_keys: HotKeys,
    transform: Callable[[DataFrame, OrderedScan], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, walk)``, using the more expensive ``walk_in_slices`` only for hot keys."""
    regular_df, hot_df = hot_keys.split(rows)
    result_df = transform(regular_df, walk)
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(transform(hot_df, walk_in_slices))
    )


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` per group. ``value_col`` must be non-null.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory.
    """
    histogram_df = rows.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    cumulative_df = walk_in_slices(histogram_df, keys, [value_col], sums=["copies"])
    running_count = col("running_copies")
    total = col("total_copies")
    spans_midpoint = ((running_count - col("copies")) * 2 <= total) & (
        running_count * 2 >= total
    )
    return (
        cumulative_df.filter(spans_midpoint)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"), F.max(total).alias("value_count"))
    )


def _compute_slice_boundary_state(
    windowed_df: DataFrame, sums: Sequence[str], neighbours: Sequence[str]
) -> DataFrame:
    """Compute offsets, totals and lag/lead values for each slice of a multi-slice group."""
    slice_stats_df = windowed_df.groupBy(_SLICE_COLUMN).agg(
        count("*").alias("_rows"),
        *[F.sum(name).alias(f"sum_{name}") for name in sums],
        *[min_by(name, "position").alias(f"first_{name}") for name in neighbours],
        *[max_by(name, "position").alias(f"last_{name}") for name in neighbours],
    )
    window = Window.partitionBy(f"{_SLICE_COLUMN}.group").orderBy(
        f"{_SLICE_COLUMN}.number"
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_stats_df.select(
        _SLICE_COLUMN,
        "_rows",
        count("*").over(full_window).alias("_slices"),
        F.sum("_rows").over(preceding_window).alias("_rows_before"),
        *[
            F.sum(f"sum_{name}").over(preceding_window).alias(f"_before_{name}")
            for name in sums
        ],
        *[
            F.sum(f"sum_{name}").over(full_window).alias(f"_total_{name}")
            for name in sums
        ],
        *[
            lag(f"last_{name}").over(window).alias(f"_previous_{name}")
            for name in neighbours
        ],
        *[
            lead(f"first_{name}").over(window).alias(f"_next_{name}")
            for name in neighbours
        ],
    ).filter(col("_slices") > 1)
