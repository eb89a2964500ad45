"""Vectorised hashing of words and word shingles for batches of texts.

A word is a case-insensitive sequence of letters and digits. A shingle is a sequence of consecutive
words (a word n-gram), weighted by the number of times it occurs in the text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, size

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


class HashSequences(NamedTuple):
    """One sequence of 64-bit hashes per text, stored as a flat array plus sequence lengths."""

    hashes: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each text's sequence."""
        return np.cumsum(self.sizes) - self.sizes

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array with one ``array<bigint>`` per text."""
        offsets = np.append(self.starts, len(self.hashes)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.hashes.view(np.int64))


def salted_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Compute a salted 64-bit hash of each value."""
    mixed = values + (np.atleast_1d(salt).astype(np.uint64) + 1) * _GAMMA
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def concat_ranges(sizes: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def code_points(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's code points and all characters up to the highest one, for lookup tables."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return codes, np.arange(codes.max(initial=0) + 1, dtype=np.uint32).view("U1")


def hash_words(texts: list[str]) -> HashSequences:
    """Hash the words of each text, preserving order."""
    casefolded = [text.casefold() + " " for text in texts]
    codes, alphabet = code_points(" " + "".join(casefolded))
    is_word_char = np.char.isalnum(alphabet).take(codes)
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    text_ends = np.cumsum([len(text) for text in casefolded])
    word_counts = np.diff(np.searchsorted(boundaries[::2], text_ends), prepend=0)

    # Polynomial hash over the whole batch, split at word boundaries and shifted to each word's start.
    powers = np.cumprod(np.full(len(codes), _GAMMA, np.uint64))
    sums = np.add.reduceat(codes * powers, boundaries)[::2]
    shifted = sums * powers[::-1][boundaries[::2]] * pow(_GAMMA, -len(codes), 2**64)
    return HashSequences(salted_hash(shifted), word_counts)


def hash_shingles(words: HashSequences, width: int) -> HashSequences:
    """Hash the shingles of each text, preserving order.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    # Zero-pad each text so that no shingle crosses into the next one.
    starts = words.starts + np.arange(len(words.sizes)) * width
    padded = np.zeros(len(words.hashes) + (len(words.sizes) + 1) * width, np.uint64)
    padded[concat_ranges(words.sizes, starts)] = words.hashes
    combined = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        combined = combined * _FIRST + padded[offset : offset - width]
    shingle_counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return HashSequences(
        salted_hash(combined[concat_ranges(shingle_counts, starts)]), shingle_counts
    )


def count_hashes(sequences: HashSequences) -> tuple[HashSequences, np.ndarray]:
    """Return the distinct hashes in each sequence and their occurrence counts."""
    sorted_hashes = np.concatenate(
        [
            np.sort(sequence)
            for sequence in np.split(sequences.hashes, sequences.starts[1:])
        ]
    )
    text_indices = sequences.owners
    is_first = np.diff(text_indices, prepend=-1) > 0
    is_first[1:] |= sorted_hashes[1:] != sorted_hashes[:-1]
    first_indices = np.flatnonzero(is_first)
    sizes = np.bincount(text_indices[first_indices], minlength=len(sequences.sizes))
    return HashSequences(sorted_hashes[first_indices], sizes), np.diff(
        first_indices, append=len(sorted_hashes)
    )


def hash_occurrences(sequences: HashSequences) -> HashSequences:
    """Convert each sequence to a set by salting every hash with its occurrence index.

    The Jaccard similarity of two such sets equals the weighted Jaccard similarity of the sequences.
    """
    distinct, counts = count_hashes(sequences)
    return HashSequences(
        salted_hash(np.repeat(distinct.hashes, counts), concat_ranges(counts)),
        sequences.sizes,
    )


def similarity(left: str, right: str) -> Column:
    """Compute the exact weighted Jaccard similarity of two ``hash_occurrences`` columns.

    At least one of the two arrays must be non-empty.
    """
    intersection_size = size(array_intersect(left, right))
    return intersection_size / (size(left) + size(right) - intersection_size)
