"""Cluster similar sets from candidate buckets without materializing each bucket's pairs.

The clusters match those of an all-pairs comparison within each bucket, and are built in three steps:

1. Compare each node with one pivot from its buckets. This merges most groups of near-duplicates.
2. Prune nodes that overlap too little with all other clusters combined. This empties buckets whose
   members share only boilerplate.
3. In buckets that still span multiple clusters, compare the nodes outside the largest cluster with
   all other members, in blocks of bounded size. Tasks emit only edges that connect two clusters.

The first two steps run in linear time and are repeated while they significantly reduce the work.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    mode,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from daybook.llm.groups import with_group_totals
from daybook.llm.shingles import similarity
from daybook.operators.components import connected_components
from daybook.operators.skew import find_hot_keys, salted_join, prevent_broadcast
from daybook.session import create_empty_df, scratch_table

CELL_ELEMENTS = 100_000
CHEAP_COMPARISONS = 1_000

# Prevents floating-point error from pruning a node that is exactly at the threshold.
_TOLERANCE = 1e-6


def cluster_similar_nodes(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each linked ``node`` with its cluster's ``root``. Roots themselves have no row.

    ``members`` has one row per ``bucket`` and ``node``; ``sets`` has each node's ``elements``.
    Two nodes are linked if they share a bucket and their Jaccard similarity is at least ``threshold``.
    """
    roots = create_empty_df(members.sparkSession, "node bigint, root bigint")
    members = members.withColumns({"root": col("node"), "slack": lit(0.0)})
    num_pairs = math.inf
    for iteration in count():
        roots = connected_components(
            roots.union(_find_pivot_edges(members, sets, threshold, iteration))
        )
        members = _prune_candidates(members, roots, sets, threshold)
        buckets = _summarize_multi_cluster_buckets(members)
        size = col("bucket_size")
        prev_num_pairs = num_pairs
        num_rows, num_pairs = buckets.agg(
            F.sum(size), F.sum(size * 1.0 * col("outsiders"))
        ).first()
        if not num_rows:
            return roots
        if num_pairs <= num_rows * CHEAP_COMPARISONS or num_pairs > prev_num_pairs / 2:
            unresolved = salted_join(members, buckets, ["bucket"])
            return connected_components(
                roots.union(_find_remaining_edges(unresolved, sets, threshold))
            )


def _find_pivot_edges(
    members: DataFrame, sets: DataFrame, threshold: float, seed: int
) -> DataFrame:
    """Link each node to its most frequent pivot if their similarity meets ``threshold``.

    A bucket's pivot is the member with the highest ``slack``.
    """
    pivot_priority = struct("slack", xxhash64("node", lit(seed)), "node", "root")
    pairs = scratch_table(
        with_group_totals(
            members,
            ["bucket"],
            [F.max(pivot_priority).alias("pivot")],
            spread_by="node",
        )
        .filter(col("root") != col("pivot.root"))
        .groupBy("node")
        .agg(mode("pivot.node", deterministic=True).alias("pivot")),
        "pivot-pairs",
    )
    node_sets = pairs.join(prevent_broadcast(sets), "node")
    pivot_sets = prevent_broadcast(sets.toDF("pivot", "pivot_elements"))
    joined = salted_join(
        node_sets, pivot_sets, ["pivot"], hot=find_hot_keys(pairs, ["pivot"])
    )
    return joined.filter(similarity("elements", "pivot_elements") >= threshold).select(
        "node", "pivot"
    )


def _filter_multi_cluster_groups(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    is_multi_cluster = (F.min("root") < F.max("root")).alias("mixed")
    return with_group_totals(
        df, [key], [is_multi_cluster, *aggregates], "node", col("mixed")
    ).drop("mixed")


def _prune_candidates(
    members: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep only the members that could still match a node in another cluster.

    An element is private if it occurs in only one cluster. For a and b in different clusters,
    similarity is at most shared(a) / (size(a) + private(b)). ``slack`` is the number of shared
    elements a has beyond what the threshold requires, assuming b has no private elements.
    """
    assignments = members.select("bucket", "node").join(roots, "node", "left")
    assignments = assignments.withColumn("root", coalesce("root", "node"))
    unresolved = scratch_table(
        _filter_multi_cluster_groups(assignments, "bucket"), "mixed-buckets"
    )
    elements = (
        unresolved.select("node", "root")
        .distinct()
        .join(prevent_broadcast(sets), "node")
        .select(
            "node",
            "root",
            F.size("elements").alias("size"),
            explode("elements").alias("id"),
        )
    )
    size, shared_count = col("size"), col("count")
    candidate_nodes = (
        _filter_multi_cluster_groups(elements, "id")
        .groupBy("node", "size")
        .count()
        .withColumns(
            {
                "private": size - shared_count,
                "slack": shared_count - threshold * size + _TOLERANCE,
            }
        )
        .filter(col("slack") >= 0)
    )
    with_slack = unresolved.join(
        scratch_table(candidate_nodes, "hopeful-nodes"), "node"
    )
    linkable = _filter_multi_cluster_groups(
        with_slack, "bucket", F.min("private").alias("least_private")
    ).filter(col("slack") >= threshold * col("least_private"))
    return scratch_table(
        linkable.select("bucket", "node", "root", "size", "slack"), "linkable"
    )


def _summarize_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-cluster bucket's size, largest cluster and count of members outside it."""
    return (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("bucket_size"),
            F.max(struct("count", "root"))["root"].alias("main_root"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(col("outsiders") > 0)
    )


def _find_remaining_edges(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Link roots by comparing nodes outside each bucket's largest cluster with all its members.

    Each node is assigned to one block (``cell``) of its largest bucket. The join on bucket pairs
    blocks rather than nodes: one block's probe nodes (``visitors``) are compared as a group with
    the build-side nodes (``hosts``) that share their buckets in another. A block pair (``meeting``)
    therefore holds at most two blocks, and each probe node appears in it once, however many
    buckets it shares with the build side.
    """
    node_buckets = members.groupBy("node", "root", "size").agg(
        F.max(struct("bucket_size", "bucket"))["bucket"].alias("home"),
        collect_list(struct("bucket", "main_root")).alias("buckets"),
    )
    block_index = pmod(xxhash64("node"), ceil(col("load") / CELL_ELEMENTS))
    with_load = with_group_totals(
        node_buckets, ["home"], [F.sum("size").alias("load")], spread_by="node"
    )
    node_blocks = scratch_table(
        with_load.withColumn("cell", xxhash64("home", block_index)), "cells"
    )

    probe_node = when(col("root") != col("main_root"), col("node"))
    bucket_blocks = (
        node_blocks.select("node", "root", "cell", inline("buckets"))
        .groupBy("bucket", "cell")
        .agg(
            collect_list("node").alias("hosts"),
            collect_list(probe_node).alias("visitors"),
        )
    )
    probe_blocks = bucket_blocks.filter(F.size("visitors") > 0).withColumnRenamed(
        "cell", "origin"
    )
    nodes_by_side = [
        array_distinct(flatten(collect_list(side))) for side in ("hosts", "visitors")
    ]
    node_metadata = node_blocks.select(
        "node", "root", col("buckets.bucket").alias("buckets")
    )
    return (
        probe_blocks.drop("hosts")
        .join(prevent_broadcast(bucket_blocks.drop("visitors")), "bucket")
        .groupBy(xxhash64("origin", "cell").alias("meeting"))
        .agg(array(*nodes_by_side).alias("roles"))
        .select("meeting", posexplode("roles").alias("visits", "nodes"))
        .withColumn("node", explode("nodes"))
        .join(prevent_broadcast(node_metadata.join(sets, "node")), "node")
        .select("meeting", "visits", "root", "buckets", "elements")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "visits")
        .mapInArrow(
            lambda batches: _compare_block_pairs(batches, threshold),
            "node bigint, root bigint",
        )
    )


def _compare_block_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges per block pair, holding the build side in memory and streaming the probe side."""
    rows = (
        row
        for batch in batches
        for row in zip(
            *[column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
    )
    for (_, is_probe_side), group in groupby(rows, itemgetter(0, 1)):
        if not is_probe_side:
            _, _, roots, bucket_lists, sets = zip(*group)
            roots = np.array(roots)
            sizes = np.array([len(element_set) for element_set in sets])
            count_shared_buckets = _build_overlap_counter(bucket_lists)
            count_shared_elements = _build_overlap_counter(sets)
            continue
        edges = []
        for _, _, root, buckets, elements in group:
            shared_counts = count_shared_elements(elements)
            is_similar = (
                shared_counts / (sizes + len(elements) - shared_counts) >= threshold
            )
            matched_roots = np.unique(
                roots[is_similar & (count_shared_buckets(buckets) > 0)]
            )
            edges += [
                {"node": root, "root": other}
                for other in matched_roots
                if other != root
            ]
            roots[np.isin(roots, matched_roots)] = root
        if edges:
            yield pa.RecordBatch.from_pylist(edges)


def _build_overlap_counter(
    sets: Sequence[np.ndarray],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that counts the given values found in each set. Sets must be non-empty."""
    vocabulary, inverse_indices = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum([0, *map(len, sets[:-1])])

    def count_overlaps(values: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(vocabulary, values).clip(max=len(vocabulary) - 1)
        is_present = np.zeros(len(vocabulary), np.int32)
        is_present[indices[vocabulary[indices] == values]] = 1
        return np.add.reduceat(is_present[inverse_indices], starts)

    return count_overlaps
