"""A quality classifier that learns attention over passages from document-level labels.

Each document is a bag of passages. Passage features are character-class bigram frequencies, hashed
word frequencies and repetition ratios. See ``attention`` for the model.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    greatest,
    length,
    lit,
    xxhash64,
)

from daybook.llm.attention import Weights, fit, forward
from daybook.llm.documents import document_key, text_or_empty, with_struct_fields
from daybook.llm.shingles import (
    HashSequences,
    code_points,
    salted_hash,
    hash_shingles,
    hash_words,
)
from daybook.llm.text_functions import make_text_udf
from daybook.session import scratch_table

PASSAGE_CHARS = 400
NUM_CHARACTER_CLASSES = 8
NUM_WORD_BUCKETS = 128
NUM_FEATURES = NUM_CHARACTER_CLASSES**2 + NUM_WORD_BUCKETS + 3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_passages: int = 60_000,
    steps: int = 1_000,
) -> Weights:
    """Fit the model on the documents for which ``labels`` has a ``quality`` of 0 or 1.

    Whole documents are sampled by hash, up to ``max_documents`` documents and ``max_passages``
    passages in total. Null ids and null labels are ignored, and multiple labels for the same id
    are averaged. If there are no labelled documents, the model scores every document 0.5.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    passage_count = greatest(ceil(length(text_or_empty()) / PASSAGE_CHARS), lit(1))
    encode_udf = make_text_udf(_encode_bags, "array<float>")
    bags = scratch_table(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .filter(passage_count <= max_passages)
        .select(xxhash64(document_key()).alias("lot"), "label", "text")
        .dropDuplicates(["lot"])
        .select(
            "lot",
            "label",
            passage_count.alias("passages"),
            encode_udf("text").alias("features"),
        ),
        "quality-sample",
    )
    # An unpartitioned window is safe: it covers two numbers per document of the bounded sample.
    cumulative_passages = F.sum("passages").over(Window.orderBy("lot")).alias("so_far")
    selected_keys = bags.select("lot", cumulative_passages).filter(
        col("so_far") <= max_passages
    )
    sample = (
        bags.join(broadcast(selected_keys), "lot", "left_semi").toArrow().sort_by("lot")
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    return fit(
        features, sample["passages"].to_numpy(), sample["label"].to_numpy(), steps
    )


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """Score each document's full ``text``, adding ``score`` and ``focus`` columns.

    ``score`` is the probability of label 1. ``focus`` is the start offset of the passage with the
    highest attention weight; ties go to the first. Null or empty text is scored as one empty
    passage. Ids are not used, so null ids and duplicate rows get no special handling. Empty input
    returns no rows. Other columns are passed through, unless they share a name with an output column.
    """

    def score_batch(texts: list[str]) -> list[tuple[float, int]]:
        features, passage_counts = encode_passages(texts)
        result = forward(weights, features, passage_counts)
        attention_by_doc = np.split(result.attention, np.cumsum(passage_counts)[:-1])
        focus_offsets = [
            len(text) * attention.argmax() // len(attention)
            for text, attention in zip(texts, attention_by_doc)
        ]
        return list(zip(result.score, focus_offsets))

    return with_struct_fields(
        docs, make_text_udf(score_batch, "score double, focus bigint")("text")
    )


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages and return their features and the count per text."""
    passage_counts = np.array(
        [max(-(-len(text) // PASSAGE_CHARS), 1) for text in texts]
    )
    passages = [
        text[len(text) * index // count : len(text) * (index + 1) // count]
        for text, count in zip(texts, passage_counts.tolist())
        for index in range(count)
    ]
    words = hash_words(passages)
    shingles = hash_shingles(words, 4)
    text_indices = np.repeat(np.arange(len(texts)), passage_counts)
    columns = [
        _character_bigram_frequencies(passages),
        _relative_frequencies(
            words.hashes % NUM_WORD_BUCKETS, words.sizes, NUM_WORD_BUCKETS
        )
        / 16,
        _repetition_ratio(words, words.owners) ** 2,
        _repetition_ratio(shingles, text_indices[shingles.owners]) ** 2,
        words.sizes / PASSAGE_CHARS,
    ]
    return np.sqrt(np.column_stack(columns), dtype=np.float32), passage_counts


def _encode_bags(texts: list[str]) -> pa.ListArray:
    features, passage_counts = encode_passages(texts)
    offsets = np.append(0, np.cumsum(passage_counts) * NUM_FEATURES).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, features.ravel())


def _character_bigram_frequencies(passages: list[str]) -> np.ndarray:
    codes, alphabet = code_points(" ".join(["", *passages, ""]))
    class_masks = [
        np.char.isupper(alphabet),
        np.char.isalpha(alphabet),
        np.char.isnumeric(alphabet),
        alphabet == "\n",
        np.char.isspace(alphabet),
        np.isin(alphabet, list(".,")),
        np.isin(alphabet, list("!?:;'\"()-")),
    ]
    char_classes = (
        np.select(class_masks, range(1, NUM_CHARACTER_CLASSES))
        .astype(np.uint8)
        .take(codes)
    )
    lengths = np.array([len(passage) + 1 for passage in passages])
    return _relative_frequencies(
        char_classes[:-1] * NUM_CHARACTER_CLASSES + char_classes[1:],
        lengths,
        NUM_CHARACTER_CLASSES**2,
    )


def _relative_frequencies(
    values: np.ndarray, sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a normalised histogram over ``range(num_bins)`` for each sequence of the given sizes."""
    flat_indices = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + values.astype(
        np.int16
    )
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_bins).reshape(
        -1, num_bins
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _repetition_ratio(sequences: HashSequences, group_ids: np.ndarray) -> np.ndarray:
    """Return the fraction of each sequence's hashes that occur more than once in their group."""
    salted_hashes = salted_hash(sequences.hashes, group_ids)
    _, inverse, counts = np.unique(
        salted_hashes, return_inverse=True, return_counts=True
    )
    return _relative_frequencies(counts[inverse] > 1, sequences.sizes, 2)[:, 1]
