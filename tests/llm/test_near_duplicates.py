"""Shingles, DartMinHash and the classes of near copies, against brute force."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import linking
from daybook.llm.darts import signatures
from daybook.llm.near_duplicates import mark_near_duplicates
from daybook.llm.shingles import (
    HashSequences,
    hash_occurrences,
    hash_shingles,
    hash_words,
)
from daybook.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    reference_connected_components,
    documents,
    replace_words,
    generate_text,
    shingle_list,
    weighted_jaccard,
    add_conflicting_columns,
)


@settings(deadline=None)
@given(st.lists(st.text("aAbß1 ,_\n\0é字😀", max_size=40), min_size=1, max_size=5))
def test_hashed_shingles_overlap_as_real_ones_do(texts):
    together = (
        hash_occurrences(hash_shingles(hash_words(texts), 2)).to_arrow().to_pylist()
    )
    alone = set(
        hash_occurrences(hash_shingles(hash_words(texts[-1:]), 2)).to_arrow()[0].as_py()
    )
    last = Counter(shingle_list(texts[-1], 2))
    for text, hashes in zip(texts, together):
        real = Counter(shingle_list(text, 2))
        assert (len(set(hashes)), len(alone & set(hashes))) == (
            real.total(),
            (real & last).total(),
        )


@pytest.mark.parametrize(
    "left, right",
    [
        ([1, 2, 3, 10, 1, 40], [1, 5, 3, 4, 2, 30]),
        ([1], [3]),
        ([1] * 3000, [1, 2] * 1500),
    ],
)
def test_signatures_agree_as_often_as_the_weighted_similarity(left, right):
    chance, agreement = np.random.default_rng(0), []
    for _ in range(60):
        hashes = chance.integers(0, 2**63, len(left)).astype(np.uint64)
        sets = HashSequences(np.tile(hashes, 2), np.array([len(left), 0, len(right)]))
        first, empty, second = signatures(sets, np.array(left + right), 160)
        assert first.all() and not empty.any()
        agreement.append((first == second).mean())
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(agreement) == pytest.approx(expected, abs=0.02)


def test_classes_are_those_of_comparing_all_pairs(spark, sample_dir):
    base = generate_text("base", 150)
    long = generate_text("long", 60_000)
    boilerplate = generate_text("footer", 100)
    texts = [row.text for row in DOCUMENTS.read(spark, sample_dir("sf0.001")).collect()]
    # A chain whose ends are far apart, near copies of one text, and pages that share a footer.
    texts += [replace_words(base, *range(5, 5 + 12 * step, 6)) for step in range(10)]
    chance = random.Random(0)
    texts += [
        replace_words(base, *chance.sample(range(150), 3), mark=f"y{n}")
        for n in range(40)
    ]
    texts += [f"{generate_text(n, n)} {boilerplate}" for n in range(4, 40)]
    # These two have a similarity of exactly 0.8, and the next two only by ignoring weights.
    texts += [
        generate_text("edge", 49),
        replace_words(generate_text("edge", 49), 20),
        "la " * 100,
        "la " * 500,
    ]
    texts += [
        long,
        replace_words(long, 59_990),
        f"{long[:200_000]} {generate_text('tail', 30_000)}",
    ]
    texts += ["Two words", "two, WORDS!", "two other words"]

    bags = [Counter(shingle_list(text)) for text in texts]
    links = [
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if not bags[left].keys().isdisjoint(bags[right].keys())
        and weighted_jaccard(bags[left], bags[right]) >= 0.8
    ]
    expected = reference_connected_components(range(len(texts)), links)
    sizes = Counter(expected.values())
    found = (
        mark_near_duplicates(documents(spark, enumerate(texts))).drop("text").collect()
    )
    assert sorted(found) == [
        (n, top, sizes[top], n == top) for n, top in expected.items()
    ]


def test_crowded_buckets_lose_no_link(spark, as_at_scale):
    chance = random.Random(1)
    sets = {
        node: set(chance.sample(range(16), chance.randint(8, 11)))
        for node in range(150)
    }
    members = [(bucket, node) for node in sets for bucket in chance.sample(range(4), 2)]
    links = [
        (left, right)
        for (bucket, left), (other, right) in combinations(members, 2)
        if bucket == other
        and len(sets[left] & sets[right]) / len(sets[left] | sets[right]) >= 0.8
    ]
    with mock.patch.multiple(linking, CELL_ELEMENTS=100, CHEAP_COMPARISONS=0):
        roots = linking.cluster_similar_nodes(
            spark.createDataFrame(members, "bucket bigint, node bigint"),
            spark.createDataFrame(
                [(node, list(held)) for node, held in sets.items()],
                "node bigint, elements array<bigint>",
            ),
            0.8,
        ).collect()
    expected = reference_connected_components(sets, links)
    assert (
        reference_connected_components(sets, roots) == expected
        and 10 < len(set(expected.values())) < 140
    )


def test_odd_rows_and_clashing_columns(spark):
    text = generate_text(1, 60)
    rows = [(1, None), (2, ""), (3, "?!"), (4, "!?"), (None, "a")]
    rows += [(None, text), (5, text), (5, text)]
    docs = add_conflicting_columns(documents(spark, rows), "kept", "class_id")
    found = mark_near_duplicates(docs).select(
        "doc_id", "class_id", "class_size", "kept", "node"
    )
    assert Counter(row[:4] for row in found.collect() if row.node == "mine") == {
        (1, 2, 2, False): 1,
        (2, 2, 2, True): 1,
        (3, 3, 1, True): 1,
        (4, 4, 1, True): 1,
        (None, 5, 3, False): 1,
        (5, 5, 3, True): 2,
        (None, None, 1, True): 1,
    }


def test_an_empty_table(spark):
    marked = mark_near_duplicates(documents(spark, []))
    assert (
        marked.columns[2:] == ["class_id", "class_size", "kept"]
        and not marked.collect()
    )
