"""Connected components.

The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), reduce a graph of any diameter to one star per component in few iterations.
Before each iteration, every task also contracts its local edges to speed up convergence.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from daybook.operators.skew import salted_join
from daybook.session import checkpoint, scratch_table

# At Spark's default batch size, a task holds up to half a million edges in memory.
ARROW_BATCHES_AT_ONCE = 50
EDGES_PER_TASK = 100_000


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    node_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges_df = scratch_table(edges_df, "links")
    # Larger partitions contract more edges. No iteration adds edges, so this count always suffices.
    num_partitions = edges_df.count() // EDGES_PER_TASK + 1
    while True:
        distinct_edges_df = (
            edges_df.filter(col("node") != col("root"))
            .distinct()
            .coalesce(num_partitions)
        )
        edges_df = scratch_table(
            _contract_local_components(distinct_edges_df, ARROW_BATCHES_AT_ONCE),
            "components",
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(checkpoint(_large_star(edges_df)))


def _lowest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's smallest neighbour."""
    min_neighbours_df = _lowest_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = salted_join(edges_df, min_neighbours_df, ["root"], "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = salted_join(edges_df, _lowest_neighbours(edges_df), ["node"])
    return joined_df.select(source_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    degrees_df = (
        edges_df.unpivot([], ["node", "root"], "role", "id")
        .groupBy("id")
        .agg(count("*").alias("edges"), bool_or(col("role") == "node").alias("points"))
    )
    return degrees_df.filter(col("points") & (col("edges") > 1)).isEmpty()


def _contract_local_components(
    edges_df: DataFrame, batches_per_chunk: int
) -> DataFrame:
    """Contract each bounded chunk of a partition's edges to one star per local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            batch = pa.concat_batches(chunk)
            ids = pc.unique(pa.concat_arrays(batch.columns)).sort()
            endpoints = np.stack(
                [pc.index_in(column, ids).to_numpy() for column in batch.columns]
            )
            roots = np.arange(len(ids))
            while (roots[endpoints[0]] != roots[endpoints[1]]).any():
                np.minimum.at(
                    roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            nodes = np.flatnonzero(roots != np.arange(len(ids)))
            yield pa.record_batch(
                [ids.take(nodes), ids.take(roots[nodes])], schema=batch.schema
            )

    return edges_df.mapInArrow(contract_partition, edges_df.schema)
