"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

1. Slide item-length windows over each text and compute a 64-bit SimHash fingerprint per window.
   A bounded Bloom-style filter prunes windows with too few benchmark shingles to pass step 3.
2. Split fingerprints into blocks and join windows to items on each block. If two fingerprints
   differ in at most ``radius`` bits, some block differs in at most ``radius // BLOCKS`` bits, so
   all such pairs are found.
3. Verify each candidate pair using the exact weighted Jaccard similarity of its shingles.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from daybook.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    join_on_document_key,
    document_key,
)
from daybook.llm.shingles import (
    HashSequences,
    hash_occurrences,
    salted_hash,
    hash_shingles,
    hash_words,
)
from daybook.llm.sliding import fingerprints, window_similarities
from daybook.llm.text_functions import make_text_udf
from daybook.operators.skew import salted_join, adaptive_join, prevent_broadcast
from daybook.session import scratch_table

BLOCKS, BLOCK_BITS = 4, 16

# Caps the shingle filter at 32 MiB. Saturation adds false positives, but never false negatives.
MAX_SIEVE_SLOTS = 2**22

_ITEM_SCHEMA = "length bigint, fingerprint bigint, elements array<bigint>"
_PASSAGE_SCHEMA = (
    "length bigint, first_word bigint, shingles array<bigint>, "
    "start array<bigint>, fingerprint array<bigint>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Shingle size, similarity threshold and Hamming search radius for contamination detection.

    A verbatim copy has the same fingerprint as the item. At a similarity of 0.8, the Hamming
    distance is about 10 bits and exceeds the default radius in about 0.1% of cases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 19


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``leaks``, the ``benchmark`` items found in each text, and a ``contaminated`` flag.

    Each leak contains the ``item_id`` and the ``similarity`` and ``first_word`` of the best
    matching window, with ties broken by earliest position. Matching ignores case and punctuation.
    Texts and items are never truncated, and a text shorter than an item is treated as one window.
    An item shorter than a shingle matches only texts consisting of exactly those words. Texts and
    items that are null, empty or contain no words never match.

    Null IDs are treated as regular IDs, duplicate rows get the same result, and benchmark items are
    deduplicated. Empty ``docs`` produce no rows, and an empty benchmark produces no leaks. Other
    columns of ``docs`` are preserved unless their names collide with an output column.
    """
    best_match = F.max(struct("similarity", (-col("first_word")).alias("earliness")))
    leak = struct(
        "item_id", "best.similarity", (-col("best.earliness")).alias("first_word")
    )
    leaks = (
        _find_verified_windows(docs, benchmark, config)
        .groupBy(DOCUMENT_KEY_COLUMN, "item_id")
        .agg(best_match.alias("best"))
        .groupBy(DOCUMENT_KEY_COLUMN)
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    return join_on_document_key(docs, leaks).withColumns(
        {"leaks": coalesce("leaks", array()), "contaminated": col("leaks").isNotNull()}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that ``mark_contaminated`` would not flag, with all columns unchanged."""
    contaminated_keys = (
        _find_verified_windows(docs, benchmark, config)
        .select(DOCUMENT_KEY_COLUMN)
        .distinct()
    )
    return join_on_document_key(docs, contaminated_keys, "left_anti")


def find_neighbours_within_radius(
    probes: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """Pair each probe ``fingerprint`` with every indexed ``neighbour`` within the Hamming radius.

    Only fingerprints with the same ``length`` are compared. The indexed side is expanded to all
    block values within the per-block radius, so the larger probe side needs only one row per block.
    """
    flip_masks = (
        probes.sparkSession.range(2**BLOCK_BITS)
        .filter(bit_count("id") <= radius // BLOCKS)
        .agg(collect_list("id"))
        .scalar()
    )
    block_index = (
        _explode_fingerprint_blocks(indexed)
        .withColumn("flip", explode(flip_masks))
        .select(
            "length",
            "block",
            col("value").bitwiseXOR(col("flip")).alias("value"),
            col("fingerprint").alias("neighbour"),
        )
    )
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("neighbour")))
    return (
        salted_join(
            _explode_fingerprint_blocks(probes),
            prevent_broadcast(block_index),
            ["length", "block", "value"],
        )
        .filter(hamming_distance <= radius)
        .select("length", "fingerprint", "neighbour")
        .distinct()
    )


def _explode_fingerprint_blocks(sketches: DataFrame) -> DataFrame:
    block_values = [
        shiftright("fingerprint", block * BLOCK_BITS).bitwiseAND(2**BLOCK_BITS - 1)
        for block in range(BLOCKS)
    ]
    distinct_fingerprints = sketches.select("length", "fingerprint").distinct()
    return distinct_fingerprints.select(
        "*", posexplode(array(*block_values)).alias("block", "value")
    )


def _find_verified_windows(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the best candidate window per passage and item, if it meets the threshold."""
    items = scratch_table(
        _fingerprint_benchmark_items(benchmark, config), "benchmark"
    ).filter(col("length") > 0)
    passages = scratch_table(_find_candidate_passages(docs, items, config), "passages")

    windows = passages.select(
        "passage", "length", inline(arrays_zip("start", "fingerprint"))
    )
    candidates = (
        salted_join(
            windows,
            find_neighbours_within_radius(windows, items, config.radius),
            ["length", "fingerprint"],
        )
        .groupBy("passage", "neighbour")
        .agg(sort_array(collect_list("start")).alias("starts"))
        .join(prevent_broadcast(passages.drop("start", "fingerprint")), "passage")
    )
    candidate_pairs = adaptive_join(
        candidates,
        items.withColumnRenamed("fingerprint", "neighbour"),
        ["length", "neighbour"],
    )
    verify_udf = arrow_udf(
        _find_best_windows, "array<struct<similarity double, start bigint>>"
    )
    best_window = inline(
        verify_udf("shingles", "starts", "elements", lit(config.threshold))
    )
    return candidate_pairs.select(
        DOCUMENT_KEY_COLUMN, "item_id", "first_word", best_window
    ).withColumn("first_word", col("first_word") + col("start"))


def _find_best_windows(
    passages: pa.Array, starts: pa.Array, items: pa.Array, thresholds: pa.Array
) -> pa.Array:
    """Return each row's best window as a one-element list, or an empty list if below the threshold.

    Ties are broken by earliest position.
    """
    results = []
    for *list_scalars, threshold in zip(passages, starts, items, thresholds):
        shingles, offsets, item = (scalar.values.to_numpy() for scalar in list_scalars)
        window_size = min(len(item), len(shingles))
        scores = window_similarities(
            shingles.view(np.uint64), window_size, offsets, item.view(np.uint64)
        )
        best_idx = scores.argmax()
        results.append(
            [(scores[best_idx], offsets[best_idx])]
            if scores[best_idx] >= threshold.as_py()
            else []
        )
    window_type = pa.struct({"similarity": pa.float64(), "start": pa.int64()})
    return pa.array(results, pa.list_(window_type))


def _fingerprint_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return distinct items with their ``length`` in shingles, ``fingerprint`` and ``elements``."""

    def compute_sketches(texts: list[str]) -> pa.StructArray:
        shingles = hash_shingles(hash_words(texts), config.shingle_words)
        item_fingerprints = [
            (
                fingerprints(hashes, len(hashes), np.zeros(1, np.int64))[0]
                if len(hashes)
                else 0
            )
            for hashes in np.split(shingles.hashes, shingles.starts[1:])
        ]
        columns = [
            shingles.sizes,
            np.array(item_fingerprints, np.int64),
            hash_occurrences(shingles).to_arrow(),
        ]
        return pa.StructArray.from_arrays(
            columns, ["length", "fingerprint", "elements"]
        )

    sketches = benchmark.select(
        "item_id", make_text_udf(compute_sketches, _ITEM_SCHEMA)("text").alias("sketch")
    )
    return sketches.select("item_id", "sketch.*").distinct()


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Find the windows of each item length that pass the shingle filter, grouped into passages.

    Windows that start in the same ``length``-word segment of a text form one ``passage``, which
    stores their ``shingles`` once along with each window's ``start`` and ``fingerprint``. This
    bounds a passage to twice the item length, and a text's passages for any one length to twice
    the text length.
    """
    # Safe to collect: n shingles yield at most sqrt(2n) distinct lengths.
    lengths = [row.length for row in items.select("length").distinct().collect()]
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_shingle_filter(items)
    )

    def extract_passages(texts: list[str]) -> list[list[tuple]]:
        shingles = hash_shingles(hash_words(texts), config.shingle_words)
        text_indices = shingles.owners
        text_starts = shingles.starts
        results = [[] for _ in texts]
        for length, starts in _iter_candidate_windows(
            shingles, broadcast_filter.value, lengths, config.threshold
        ):
            segment_starts = (
                starts - (starts - text_starts[text_indices[starts]]) % length
            )
            for group in np.split(starts, np.flatnonzero(np.diff(segment_starts)) + 1):
                passage_start = group[0]
                text_idx = text_indices[group[0]]
                window_size = min(length, shingles.sizes[text_idx])
                hashes = shingles.hashes[passage_start : group[-1] + window_size]
                offsets = group - passage_start
                windows = offsets, fingerprints(hashes, window_size, offsets)
                results[text_idx].append(
                    (
                        length,
                        passage_start - text_starts[text_idx],
                        hashes.view(np.int64),
                        *windows,
                    )
                )
        return results

    passages_udf = make_text_udf(extract_passages, f"array<struct<{_PASSAGE_SCHEMA}>>")
    passages = docs.select(document_key(), inline(passages_udf("text")))
    return passages.withColumn("passage", monotonically_increasing_id())


def _build_shingle_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom-style filter mapping shingle hashes to 64-bit masks of item lengths.

    Each shingle sets a bit in its slot for the length of every item that contains it. The bit is
    rotated by the shingle's hash, so all 64 bits are used even when items have the same length.
    """
    shingle_count = items.agg(F.sum("length")).first()[0] or 0
    shingle_filter = np.zeros(
        min(2 ** (16 * shingle_count).bit_length(), MAX_SIEVE_SLOTS), np.int64
    )
    bit_position = (col("length") + shiftrightunsigned("element", 58)) % 64
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_position.cast("int"))
    populated_slots = (
        items.select("length", explode("elements").alias("element"))
        .groupBy(col("element").bitwiseAND(len(shingle_filter) - 1).alias("slot"))
        .agg(bit_or(bit).alias("bits"))
        .toArrow()
    )
    shingle_filter[populated_slots["slot"].to_numpy()] = populated_slots[
        "bits"
    ].to_numpy()
    return shingle_filter.view(np.uint64)


def _iter_candidate_windows(
    shingles: HashSequences,
    shingle_filter: np.ndarray,
    lengths: Sequence[int],
    threshold: float,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the sorted starts of windows that could be an item's best match.

    A window needs enough filter hits to reach the threshold. It is also pruned if shifting it by
    one word would only drop a shingle that misses the filter, or if an earlier window in the same
    text contains exactly the same shingles.
    """
    elements = salted_hash(shingles.hashes)
    masks = shingle_filter[elements.view(np.int64) & (len(shingle_filter) - 1)]
    hit_indices = np.flatnonzero(masks)
    text_indices = shingles.owners
    text_starts = shingles.starts
    hit_masks, rotations = masks[hit_indices], elements[hit_indices] >> 58
    masks[hit_indices] = hit_masks = (
        hit_masks >> rotations | hit_masks << (64 - rotations) % 64
    )
    hits_by_bit = {
        bit: hit_indices[hit_masks & bit != 0]
        for bit in {1 << length % 64 for length in lengths}
    }
    prefix_sums = np.cumsum(np.append(np.uint64(0), shingles.hashes))
    for length in lengths:
        bit, min_hits = 1 << length % 64, math.ceil(threshold * length - 1e-9)
        hits = hits_by_bit[bit]
        first_hits = hits[: max(len(hits) - min_hits + 1, 0)]
        last_hits = hits[min_hits - 1 :]
        first_hits = first_hits[last_hits - first_hits < length]
        if not len(first_hits):
            continue
        hit_text_indices = text_indices[first_hits]
        ends = np.minimum(
            first_hits + length,
            text_starts[hit_text_indices] + shingles.sizes[hit_text_indices],
        )
        starts = np.maximum(ends - length, text_starts[hit_text_indices])
        is_dominated = (starts > text_starts[hit_text_indices]) & (
            masks[starts - 1] & ~masks[ends - 1] & bit != 0
        )
        content_hashes = salted_hash(
            prefix_sums[ends] - prefix_sums[starts], hit_text_indices
        )[~is_dominated]
        if len(content_hashes):
            yield length, np.sort(
                starts[~is_dominated][np.unique(content_hashes, return_index=True)[1]]
            )
