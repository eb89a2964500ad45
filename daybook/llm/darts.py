"""Weighted MinHash signatures using Christiani's "DartMinHash: Fast Sketching for Weighted Sets".

Each element has a weight-by-rank plane of darts, averaging one per unit area, whose positions
depend only on the element's hash. A dart hits a set if it falls below the element's weight in that
set. Each dart maps to one signature coordinate, and the signature stores the lowest-ranked hit per
coordinate. The probability that two signatures match at a coordinate equals the sets' weighted
Jaccard similarity. For n elements and k coordinates, this takes about n + k log k steps, not n * k.
"""

import math

import numpy as np

from daybook.llm.shingles import HashSequences, concat_ranges, salted_hash

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


def signatures(sets: HashSequences, weights: np.ndarray, num_hashes: int) -> np.ndarray:
    """Return a row of ``num_hashes`` hashes per set (zeros if empty). Weights must be at least 1."""
    set_indices = sets.owners
    total_weights = np.bincount(set_indices, weights, len(sets.sizes))
    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    minhashes = np.zeros(min_ranks.shape, np.uint64)
    expected_hits = num_hashes * (math.log(num_hashes) + 2)
    is_incomplete = total_weights > 0
    while is_incomplete.any():
        pending = np.flatnonzero(is_incomplete[set_indices])
        max_ranks = expected_hits / total_weights[set_indices[pending]]
        elements, ranks, darts = _generate_dart_hits(
            sets.hashes[pending], weights[pending], max_ranks
        )
        slots = set_indices[pending][elements] * num_hashes + (darts % num_hashes).view(
            np.int64
        )
        np.minimum.at(min_ranks.ravel(), slots, ranks)
        is_min_rank = ranks == min_ranks.ravel()[slots]
        minhashes.ravel()[slots[is_min_rank]] = darts[is_min_rank]
        is_incomplete &= np.isinf(min_ranks).any(axis=1)
        expected_hits *= 2
    return minhashes


def _generate_dart_hits(
    hashes: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and hash of every hit below its element's rank limit.

    Region v covers the weights from 2^v - 1 to 2^(v+1) - 1. It is split along the rank axis into
    unit-area strips, each with a Poisson-distributed number of darts. Only strips that can contain
    a hit are evaluated.
    """
    region_counts = np.ceil(np.log2(weights + 1)).astype(np.int64)
    elements = np.repeat(np.arange(len(hashes)), region_counts)
    regions = concat_ranges(region_counts)
    widths = np.ldexp(1.0, regions)
    weight_limits = (weights[elements] + 1) / widths - 1
    rank_limits = max_ranks[elements] * widths

    strip_counts = np.ceil(rank_limits).astype(np.int64)
    region_indices = np.repeat(np.arange(len(regions)), strip_counts)
    strips = concat_ranges(strip_counts)
    strip_hashes = salted_hash(
        salted_hash(hashes[elements], regions)[region_indices], strips
    )

    dart_counts = np.searchsorted(_POISSON_CDF, (strip_hashes >> 11) * 2.0**-53)
    strip_indices = np.repeat(np.arange(len(strips)), dart_counts)
    darts = salted_hash(strip_hashes[strip_indices], concat_ranges(dart_counts))
    region_indices = region_indices[strip_indices]
    weight_offsets = (darts & 0xFFFFFFFF) * 2.0**-32
    rank_offsets = (darts >> 32) * 2.0**-32 + strips[strip_indices]

    is_hit = (weight_offsets < weight_limits[region_indices]) & (
        rank_offsets < rank_limits[region_indices]
    )
    region_indices = region_indices[is_hit]
    return (
        elements[region_indices],
        rank_offsets[is_hit] / widths[region_indices],
        salted_hash(darts[is_hit]),
    )
