"""Tests for exact text deduplication using radix partitioning."""

import random
from collections import Counter

from daybook.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import documents, add_conflicting_columns


def test_groups_only_byte_identical_texts(spark, as_at_scale):
    rng = random.Random(0)
    long_prefix = "é" * 150_000
    texts = ["".join(rng.choices("aéè\0", [30, 1, 1, 1], k=rng.choice([8, 9, 72, 73])))]
    texts += [
        "".join(rng.choices("aéè\0", [60, 1, 1, 1], k=k)) for k in [8, 9, 72, 73] * 40
    ]
    texts += [
        long_prefix + "a",
        long_prefix + "a",
        long_prefix + "b",
        long_prefix,
        "Text",
        "text",
        "text ",
        None,
        "",
    ]
    texts += ["copied"] * 100
    keep_ids = {text or "": doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(text or "" for text in texts)
    result_df = mark_exact_duplicates(
        documents(spark, enumerate(texts)), first_digit_bytes=1
    )
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            text,
            keep_ids[text or ""],
            group_sizes[text or ""],
            doc_id == keep_ids[text or ""],
        )
        for doc_id, text in enumerate(texts)
    ]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (0, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "kept", "member", "rest", "length"
    )
    result = mark_exact_duplicates(docs_df).collect()
    assert sorted(
        (r.text, r.keep_id, r.group_size) for r in result if r.kept is True
    ) == [
        ("a", 1, 3),
        ("b", 1, 2),
        ("c", None, 2),
    ]
    assert len(result) == len(rows) and {(row.row, row.rest) for row in result} == {
        ("mine",) * 2
    }
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and [row.kept for row in deduplicated_df.collect()] == ["mine"] * 3
    )


def test_handles_empty_input(spark):
    result_df = mark_exact_duplicates(documents(spark, []))
    assert (
        result_df.columns[2:] == ["keep_id", "group_size", "kept"]
        and not result_df.collect()
    )
