"""Test that each pipeline stage removes only the documents it targets."""

from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from daybook.llm.tables import BENCHMARK, DOCUMENTS
from daybook.session import scratch_table
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    add_conflicting_columns,
)


def test_each_stage_removes_only_targeted_rows(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    benchmark_df = spark.createDataFrame([(1, benchmark_text)], BENCHMARK.schema)
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    languages = enumerate(["aa", "bb"] * 30, start=100)
    clean_rows = [
        (n, generate_text(n, 150, lang), lang, "web") for n, lang in languages
    ]
    clean_rows += [
        (None, generate_text("no id", 90), None, None),
        (200, generate_text("long", 50_000), "aa", "book"),
    ]
    text = clean_rows[0][1]
    removed_by_stage = {
        "language_id": [(1, None), (2, ""), (3, "12345"), (4, "Γειά σου κόσμε")],
        "exact_dedup": [(5, text), (100, text)],
        "near_dedup": [(6, replace_words(text, 70)), (7, text.upper())],
        "decontamination": [
            (
                8,
                f"{generate_text('before', 80)} {benchmark_text} {generate_text('after', 80)}",
            )
        ],
    }
    rows = clean_rows + [
        (*row, None, "web") for group in removed_by_stage.values() for row in group
    ]
    docs = add_conflicting_columns(
        documents(spark, rows, "lang string, source string"), "kept", "score"
    )
    columns = docs.columns
    expected = Counter(row[0] for row in rows)

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch_table(stage(spark, docs, str(tmp_path)), name)
        expected -= Counter(doc_id for doc_id, _ in removed_by_stage[name])
        assert docs.columns == columns
        assert (
            Counter(row.doc_id for row in docs.collect() if row.kept == "mine")
            == expected
        )

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {
        row[0]: 2 for row in clean_rows
    } | {200: 1}


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path / "data")
    work_dir = str(tmp_path / "work")
    documents(spark, enumerate("abcd")).write.parquet(f"{data_dir}/documents.parquet")
    first_stage = mock.Mock(
        side_effect=lambda spark, docs, input_dir: docs.filter("doc_id > 0")
    )

    def run_with_second_stage(condition: str):
        stages = [
            ("first", first_stage),
            ("second", lambda spark, docs, input_dir: docs.filter(condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_pipeline(spark, data_dir, work_dir)

    with pytest.raises(Exception, match="stopped"):
        run_with_second_stage("if(doc_id < 3, true, raise_error('stopped'))")
    assert sorted(
        row.doc_id for row in run_with_second_stage("doc_id < 3").collect()
    ) == [1, 2]
    assert first_stage.call_count == 1
    with pytest.raises(ValueError, match="not over elsewhere"):
        corpus_pipeline.run_pipeline(spark, "elsewhere", work_dir)


def test_empty_tables(spark, tmp_path):
    for table in (DOCUMENTS, BENCHMARK):
        spark.createDataFrame([], table.schema).write.parquet(
            f"{tmp_path}/{table.name}.parquet"
        )
    mixed_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert mixed_df.columns[-2:] == ["n_chars", "epoch"] and not mixed_df.collect()
