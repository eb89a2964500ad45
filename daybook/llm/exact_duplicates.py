"""Exact deduplication by most-significant-digit radix partitioning.

Texts are grouped by length and prefix. Each group is then split by the next chunk of bytes until it
contains a single text or no bytes remain. Texts that end up in the same group have been compared
byte for byte, so hash collisions cannot affect the result. The chunk size grows eightfold per level
to keep the number of levels small, and a text skips further levels once it is known to be unique.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from daybook.llm.documents import unique_column_name, text_or_empty
from daybook.llm.groups import with_group_totals
from daybook.operators.skew import adaptive_join, prevent_broadcast
from daybook.session import scratch_table

CHUNK_GROWTH_FACTOR = 8
MAX_CHUNK_BYTES = 2**23


def mark_exact_duplicates(docs: DataFrame, first_digit_bytes: int = 256) -> DataFrame:
    """Group identical texts, adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    Exactly one row per group is kept: the one with the largest ``doc_id``, with ties broken
    arbitrarily. Null ids sort lowest, and null text is treated as empty. Texts are compared in
    full, regardless of length. Empty input returns no rows. Other columns are passed through,
    unless they share a name with an output column.
    """
    output_cols = ["keep_id", "group_size", "kept"]
    return _group_identical_texts(docs.drop(*output_cols), first_digit_bytes).select(
        "row.*", *output_cols
    )


def drop_exact_duplicates(docs: DataFrame, first_digit_bytes: int = 256) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged."""
    return (
        _group_identical_texts(docs, first_digit_bytes).filter("kept").select("row.*")
    )


def _group_identical_texts(docs: DataFrame, first_digit_bytes: int) -> DataFrame:
    """Return each document as a ``row`` struct, with ``keep_id``, ``group_size`` and ``kept``."""
    unique_docs, candidates = _split_by_prefix(docs, first_digit_bytes)
    row_struct = struct("*").alias("row")
    # The generated id distinguishes otherwise identical rows. Materialize it to keep it stable.
    member = struct("doc_id", monotonically_increasing_id().alias("serial")).alias(
        "member"
    )
    members = scratch_table(candidates.select(row_struct, member), "copies")
    assignments = reduce(
        DataFrame.union,
        _refine_groups(members, first_digit_bytes * CHUNK_GROWTH_FACTOR),
    )
    return (
        members.join(prevent_broadcast(assignments), "member")
        .select(
            "row",
            col("group.doc_id").alias("keep_id"),
            "group_size",
            (col("member") == col("group")).alias("kept"),
        )
        .union(unique_docs.select(row_struct, "doc_id", lit(1), lit(True)))
    )


def _split_by_prefix(docs: DataFrame, prefix_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into unique rows and duplicate candidates by text length and prefix.

    This first level shuffles only lengths and prefixes. The hash is used only for routing: a
    collision sends a text through further levels, which separate it, so it is never misgrouped.
    """
    content = text_or_empty().cast("binary")
    prefix_key = [length(content), substring(content, 1, prefix_bytes)]
    hash_col = unique_column_name()
    is_shared_col = unique_column_name()
    shared_prefixes = (
        docs.select(prefix_key)
        .toDF("length", "digit")
        .groupBy("length", "digit")
        .count()
        .filter(col("count") > 1)
        .select(
            xxhash64("length", "digit").alias(hash_col), lit(True).alias(is_shared_col)
        )
        .distinct()
    )
    joined = adaptive_join(
        docs.withColumn(hash_col, xxhash64(*prefix_key)),
        shared_prefixes,
        [hash_col],
        "left",
    )
    is_unique = col(is_shared_col).isNull()
    return tuple(
        joined.filter(condition).drop(hash_col, is_shared_col)
        for condition in (is_unique, ~is_unique)
    )


def _refine_groups(members: DataFrame, chunk_bytes: int) -> Iterator[DataFrame]:
    """Yield the members resolved at each level. A group's id is its largest ``member`` value."""
    content = coalesce("row.text", lit("")).cast("binary")
    remainder = col("rest")
    unresolved = members.select(
        "member", length(content).alias("group"), content.alias("rest")
    )
    while True:
        chunks = unresolved.select(
            "member",
            col("group").alias("parent"),
            substring(remainder, 1, chunk_bytes).alias("digit"),
            substr(remainder, lit(chunk_bytes + 1)).alias("rest"),
        )
        aggregates = [F.max("member").alias("group"), count("*").alias("group_size")]
        regrouped = with_group_totals(
            chunks, ["parent", "digit"], aggregates, spread_by="member"
        )
        is_unresolved = (col("group_size") > 1) & (length(remainder) > 0)
        level = scratch_table(
            regrouped.select(
                "member",
                "group",
                "group_size",
                when(is_unresolved, remainder).alias("rest"),
            ),
            "radix-level",
        )
        yield level.filter(remainder.isNull()).drop("rest")
        unresolved = level.filter(remainder.isNotNull())
        if unresolved.isEmpty():
            return
        chunk_bytes = min(chunk_bytes * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)
