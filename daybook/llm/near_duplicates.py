"""Near-duplicate detection with DartMinHash signatures and LSH banding.

Texts with identical word sequences are deduplicated first. The rest become candidates when they
share a signature band, and ``linking`` verifies them exactly. Only candidate texts are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from daybook.llm.darts import signatures
from daybook.llm.documents import (
    DOCUMENT_KEY_COLUMN,
    join_on_document_key,
    document_key,
    unique_column_name,
)
from daybook.llm.groups import with_group_totals
from daybook.llm.linking import cluster_similar_nodes
from daybook.llm.shingles import (
    HashSequences,
    hash_occurrences,
    salted_hash,
    hash_shingles,
    count_hashes,
    hash_words,
)
from daybook.llm.text_functions import make_text_udf
from daybook.operators.skew import salted_join, prevent_broadcast
from daybook.session import scratch_table


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s ** band_size) ** bands. With the
    defaults, that is 3 in a million at the threshold, and below one in a trillion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5


def mark_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Cluster near-duplicates and add ``class_id``, ``class_size`` and ``kept`` columns.

    Clusters are the connected components of near-duplicate pairs. Full texts are compared by the
    frequency-weighted Jaccard similarity of their word shingles, ignoring case and punctuation. A
    text shorter than the shingle width forms a single shingle. A text without words matches only
    exact duplicates, and null is treated as empty.

    The largest ``doc_id`` in a cluster is kept and used as the cluster id; null ids sort lowest.
    Duplicate rows count towards the size and get the same result. Empty input returns no rows.
    Other columns are passed through, unless they share a name with an output column.
    """
    assignments = _find_duplicate_clusters(docs, config).select(
        DOCUMENT_KEY_COLUMN,
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col(DOCUMENT_KEY_COLUMN) == col("keeper")).alias("kept"),
    )
    is_singleton = col("kept").isNull()
    singleton_defaults = {
        "class_id": col("doc_id"),
        "class_size": lit(1),
        "kept": lit(True),
    }
    return join_on_document_key(docs, assignments).withColumns(
        {
            name: when(is_singleton, value).otherwise(col(name))
            for name, value in singleton_defaults.items()
        }
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return exactly one unchanged row per cluster: the one ``mark_near_duplicates`` keeps."""
    kept_col = unique_column_name()
    keep_flags = _find_duplicate_clusters(docs, config).select(
        DOCUMENT_KEY_COLUMN, (col(DOCUMENT_KEY_COLUMN) == col("keeper")).alias(kept_col)
    )
    flagged_docs = join_on_document_key(docs, keep_flags)
    representatives = flagged_docs.filter(col(kept_col)).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        flagged_docs.filter(col(kept_col).isNull())
        .unionByName(representatives)
        .drop(kept_col)
    )


def _find_duplicate_clusters(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return non-singleton documents with their representative (``keeper``) and ``class_size``."""
    signature_udf = make_text_udf(
        lambda texts: _compute_signatures(texts, config),
        "wording binary, buckets array<bigint>",
    )
    doc_signatures = scratch_table(
        docs.select(document_key(), signature_udf("text").alias("signed")).select(
            DOCUMENT_KEY_COLUMN, "signed.*", monotonically_increasing_id().alias("node")
        ),
        "signatures",
    )
    digest_groups = scratch_table(
        doc_signatures.groupBy("wording").agg(
            F.min("node").alias("node"),
            F.max(DOCUMENT_KEY_COLUMN).alias(DOCUMENT_KEY_COLUMN),
            count("*").alias("rows"),
        ),
        "wordings",
    )
    bucket_members = _find_candidate_buckets(
        doc_signatures.join(prevent_broadcast(digest_groups), "node", "left_semi")
    )
    candidates = digest_groups.join(
        bucket_members.select("node").distinct(), "node"
    ).select(DOCUMENT_KEY_COLUMN, "node")
    roots = cluster_similar_nodes(
        bucket_members, _build_shingle_sets(docs, candidates, config), config.threshold
    )

    clusters = with_group_totals(
        digest_groups.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        ),
        ["root"],
        [F.max(DOCUMENT_KEY_COLUMN).alias("keeper"), F.sum("rows").alias("class_size")],
        spread_by="node",
        having=col("class_size") > 1,
    )
    doc_digests = doc_signatures.select(DOCUMENT_KEY_COLUMN, "wording")
    assignments = salted_join(
        doc_digests, clusters.select("wording", "keeper", "class_size"), ["wording"]
    )
    return assignments.drop("wording").distinct()


def _find_candidate_buckets(doc_signatures: DataFrame) -> DataFrame:
    """Return one row per ``bucket`` and ``node`` for buckets with more than one node."""
    bucket_members = doc_signatures.select(explode("buckets").alias("bucket"), "node")
    aggregations = [count("*").alias("nodes")]
    collisions = with_group_totals(
        bucket_members, ["bucket"], aggregations, "node", having=col("nodes") > 1
    )
    return scratch_table(collisions.drop("nodes"), "buckets")


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    def to_shingle_sets(texts: list[str]) -> pa.ListArray:
        return hash_occurrences(
            hash_shingles(hash_words(texts), config.shingle_words)
        ).to_arrow()

    node_texts = join_on_document_key(
        docs.select("doc_id", "text"), nodes, "inner"
    ).dropDuplicates(["node"])
    shingle_set = make_text_udf(to_shingle_sets, "array<bigint>")("text")
    return scratch_table(
        node_texts.select("node", shingle_set.alias("elements")), "shingles"
    )


def _compute_signatures(
    texts: list[str], config: NearDuplicateConfig
) -> pa.StructArray:
    """Compute a digest of each text's words and one LSH bucket per band.

    A text without words gets a digest of the raw text and no buckets.
    """
    words = hash_words(texts)
    digests = [
        xxhash.xxh3_128_digest(word_hashes.tobytes() or text.encode())
        for text, word_hashes in zip(texts, np.split(words.hashes, words.starts[1:]))
    ]
    shingles, weights = count_hashes(hash_shingles(words, config.shingle_words))
    has_words = words.sizes > 0
    minhashes = signatures(shingles, weights, config.bands * config.band_size)[
        has_words
    ]
    # Each DartMinHash dart has a fixed signature position, so a band's sum also identifies the band.
    buckets = salted_hash(minhashes.reshape(-1, config.band_size).sum(axis=1))
    columns = [
        pa.array(digests, pa.binary()),
        HashSequences(buckets, has_words * config.bands).to_arrow(),
    ]
    return pa.StructArray.from_arrays(columns, ["wording", "buckets"])
