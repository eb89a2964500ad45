"""SimHash fingerprints and exact similarities for sliding windows, with one update per shingle.

A window is the ``hash_occurrences`` set of its shingles. Advancing it by one word removes one
element and adds another, so sums are computed incrementally without materialising any window.
"""

from collections.abc import Callable

import numpy as np

from daybook.llm.shingles import salted_hash


def fingerprints(
    shingles: np.ndarray, window_size: int, starts: np.ndarray
) -> np.ndarray:
    """Compute the SimHash (bitwise majority) of the ``window_size`` shingles at each start."""

    def unpack_bits(hashes: np.ndarray) -> np.ndarray:
        return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)

    return np.packbits(
        2 * _window_sums(shingles, window_size, starts, unpack_bits) > window_size
    ).view(np.int64)


def window_similarities(
    shingles: np.ndarray, window_size: int, starts: np.ndarray, item_hashes: np.ndarray
) -> np.ndarray:
    """Compute each window's weighted Jaccard similarity to an item's ``hash_occurrences`` set."""
    intersection_sizes = _window_sums(
        shingles, window_size, starts, lambda hashes: np.isin(hashes, item_hashes)
    )
    return intersection_sizes / (window_size + len(item_hashes) - intersection_sizes)


def _window_sums(
    shingles: np.ndarray,
    window_size: int,
    starts: np.ndarray,
    indicator_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``indicator_fn``, which returns 0/1 values for each element, over each window.

    A shingle is added and removed using its highest occurrence index in the current window.
    """
    num_shingles = len(shingles)
    sort_keys = np.unique(shingles, return_inverse=True)[
        1
    ] * 2 * num_shingles + np.arange(num_shingles)
    sorted_keys = np.sort(sort_keys)
    ranks = np.searchsorted(sorted_keys, sort_keys)
    duplicates_before = ranks - np.searchsorted(
        sorted_keys, sort_keys - window_size + 1
    )
    duplicates_after = np.searchsorted(sorted_keys, sort_keys + window_size) - ranks - 1

    deltas = indicator_fn(salted_hash(shingles, duplicates_before)).view(np.int8)
    deltas[window_size:] -= indicator_fn(
        salted_hash(shingles, duplicates_after)[: num_shingles - window_size]
    ).view(np.int8)
    return np.cumsum(deltas, axis=0, dtype=np.int32)[starts + window_size - 1]
