"""Test that the quality classifier learns from document labels and attends to relevant passages."""

import numpy as np
import pytest

from daybook.llm import attention
from daybook.llm.quality import PASSAGE_CHARS, train_quality_model, score_quality
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

# Synthetic spam text.
SPAM = " BUY!!! NOW$$$ 100% ###" * 25


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 4))
    sizes = np.array([1, 5, 3])
    targets = np.array([1, 0, 1])
    weights = attention.fit(features, sizes, targets, steps=10)

    def compute_loss(name, delta):
        score = attention.forward(
            weights | {name: weights[name] + delta}, features, sizes
        ).score
        return -np.log(np.where(targets, score, 1 - score)).mean()

    for name, gradient in attention.compute_gradients(
        weights, features, sizes, targets
    ).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        finite_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert finite_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_detects_spam_passage_in_long_document_and_scores_edge_case_rows(spark):
    texts = [
        generate_text(n, 20 + 7 * n) + SPAM * (n % 2) + " " + generate_text(-n, 300)
        for n in range(120)
    ]
    label_rows = [(n, 1 - n % 2) for n in range(120)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 1),
    ]
    training_docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, None)])
    weights = train_quality_model(
        add_conflicting_columns(training_docs, "label"), labels(spark, label_rows)
    )

    clean_prefix = generate_text("long", 30_000)
    rows = [
        (1, clean_prefix),
        (2, f"{clean_prefix}{SPAM} {generate_text('end', 500)}"),
        (3, None),
        *[(None, "")] * 2,
    ]
    docs = add_conflicting_columns(documents(spark, rows), "score")
    clean_row, spam_row, *empty_rows = score_quality(docs, weights).collect()
    assert spam_row.score < 0.5 < clean_row.score and clean_row.digest == "mine"
    assert -PASSAGE_CHARS < spam_row.focus - len(clean_prefix) < len(SPAM)
    assert [row.score for row in empty_rows] == pytest.approx([empty_rows[0].score] * 3)
    assert 0 <= empty_rows[0].score <= 1


def test_training_sample_is_bounded_and_deterministic(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        "daybook.llm.quality.fit", lambda *sample: samples.append(sample)
    )
    docs = documents(spark, [(n, generate_text(n, 30 * n)) for n in range(60)])
    labels_df = labels(spark, [(n, n % 2) for n in range(60)])
    for input_df in (docs, docs.repartition(7)):
        train_quality_model(input_df, labels_df, max_documents=30, max_passages=100)
    assert 50 < len(samples[0][0]) <= 100 and (samples[0][0] == samples[1][0]).all()


def test_empty_tables(spark):
    weights = train_quality_model(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, [(1, "word")]), weights).first().score == 0.5
    assert not score_quality(documents(spark, []), weights).collect()
