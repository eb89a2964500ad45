"""Test sliding-window results against computing each window independently."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.shingles import HashSequences, hash_occurrences, salted_hash
from daybook.llm.sliding import fingerprints, window_similarities
from tests.llm.corpus import weighted_jaccard

# Use few distinct shingles so that most windows contain duplicates.
TEXTS = st.lists(st.integers(0, 5), min_size=1, max_size=40)


def hash_tokens(text: list[int]) -> np.ndarray:
    return salted_hash(np.array(text, np.uint64))


def elements(text: list[int]) -> np.ndarray:
    return hash_occurrences(
        HashSequences(hash_tokens(text), np.array([len(text)]))
    ).hashes


def simhash(text: list[int]) -> int:
    bit_counts = Counter(
        bit
        for element in elements(text).tolist()
        for bit in range(64)
        if element >> bit & 1
    )
    return sum(1 << bit for bit, count in bit_counts.items() if 2 * count > len(text))


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_fingerprints_and_similarities_match_per_window_reference(text, benchmark_item):
    window_size = min(len(text), len(benchmark_item))
    starts = np.arange(len(text) - window_size + 1)
    windows = [text[start : start + window_size] for start in starts]
    window_fingerprints = fingerprints(hash_tokens(text), window_size, starts)
    assert window_fingerprints.view(np.uint64).tolist() == list(map(simhash, windows))
    assert window_similarities(
        hash_tokens(text), window_size, starts, elements(benchmark_item)
    ).tolist() == [
        weighted_jaccard(Counter(window), Counter(benchmark_item)) for window in windows
    ]
