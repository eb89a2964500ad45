"""Tests for corpus mixing: source targets, full-epoch repetition and quality-weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from daybook.llm.mixing import MixConfig, mix_corpus, plan_mix
from tests.llm.corpus import documents, add_conflicting_columns


def test_targets_are_redistributed_until_none_exceeds_its_cap(spark, as_at_scale):
    doc_counts = {"Z": 10, "a": 100, "é": 40, None: 50}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "one\ttwo\nthree\xa0four five six", source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows, "source string")
    plan = plan_mix(docs_df, MixConfig()).collect()
    # 1,500 words are split 3:1:2:3. "Z" is capped at 100, then null at 500, then "é" at 400.
    assert {(row.source, row.source_size, row.target, row.copies) for row in plan} == {
        ("Z", 50, 100, 2),
        ("a", 500, 500, 1),
        ("é", 200, 400, 2),
        (None, 250, 500, 2),
    }
    assert len(plan) == 200 and {row.size for row in plan} == {5}


def test_last_epoch_sampling_is_quality_weighted_and_deterministic(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id % 7), "web", [9.0, 1.0, None][doc_id % 3])
        for doc_id in range(30_000)
    ]
    docs_df = documents(
        spark, [*rows, (-1, "left out", "other", 1.0)], "source string, grade double"
    )
    config = MixConfig({"web": 1}, budget=1.1)
    plan = sorted(plan_mix(docs_df, config, col("grade")).collect())
    assert plan == sorted(
        plan_mix(docs_df.repartition(5), config, col("grade")).collect()
    )

    excluded_row, *web_rows = plan
    assert (excluded_row.target, excluded_row.taken) == (0, 0)
    assert web_rows[0].target == pytest.approx(1.1 * sum(row.size for row in plan))
    assert sum(row.taken for row in web_rows) == pytest.approx(
        web_rows[0].target, abs=3.5
    )
    repeat_counts = Counter(row.doc_id % 3 for row in web_rows if row.copies == 2)
    assert {row.copies for row in web_rows} == {1, 2} and not repeat_counts[2]
    # The probability of not being sampled at weight 9 is that at weight 1, to the ninth power.
    assert 1 - repeat_counts[0] / 10_000 == pytest.approx(
        (1 - repeat_counts[1] / 10_000) ** 9, abs=0.04
    )


def test_handles_edge_case_rows_long_text_and_conflicting_columns(spark):
    rows = [(1, None, "mute"), (2, "", "mute"), (None, "a b", None), (3, "c d", None)]
    rows += [(3, "c d", None), (4, "long " * 200_000, "book")]
    docs_df = add_conflicting_columns(
        documents(spark, rows, "source string"), "epoch", "size", "copies"
    )
    mixed_df = mix_corpus(docs_df, MixConfig(budget=5))
    assert mixed_df.columns == docs_df.columns
    row_counts = Counter(
        (row.doc_id, row.epoch) for row in mixed_df.collect() if row.copies == "mine"
    )
    assert row_counts == {
        (None, 1): 1,
        (None, 2): 1,
        (3, 1): 2,
        (3, 2): 2,
        (4, 1): 1,
        (4, 2): 1,
    }


def test_handles_empty_input(spark):
    plan_df = plan_mix(documents(spark, [], "source string"), MixConfig())
    assert plan_df.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert not plan_df.collect()
