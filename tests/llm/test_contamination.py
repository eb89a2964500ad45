"""Tests that benchmark contamination detection matches a brute-force sliding-window search."""

import random
from collections import Counter
from unittest import mock

import pytest

from daybook.llm import contamination
from daybook.llm.contamination import mark_contaminated, find_neighbours_within_radius
from daybook.llm.tables import BENCHMARK
from daybook.session import scratch_table
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    shingle_list,
    weighted_jaccard,
    add_conflicting_columns,
)


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), BENCHMARK.schema)


def max_window_similarity(text: str, item: str) -> float:
    text_shingles = shingle_list(text)
    item_shingles = shingle_list(item)
    starts = range(max(len(text_shingles) - len(item_shingles), 0) + 1)
    windows = (
        Counter(text_shingles[start : start + len(item_shingles)]) for start in starts
    )
    return max(weighted_jaccard(window, Counter(item_shingles)) for window in windows)


@pytest.mark.parametrize("radius", [3, 10])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 13)) for i in range(400)
    ]
    probes = [rng.choice(indexed) ^ mask for mask in flip_masks]

    def make_fingerprints_df(fingerprints):
        rows = [(7, fingerprint - 2**63) for fingerprint in fingerprints]
        return spark.createDataFrame(rows, "length bigint, fingerprint bigint")

    result = find_neighbours_within_radius(
        make_fingerprints_df(probes), make_fingerprints_df(indexed), radius
    ).collect()
    assert {(row.fingerprint + 2**63, row.neighbour + 2**63) for row in result} == {
        (probe, candidate)
        for probe in probes
        for candidate in indexed
        if (probe ^ candidate).bit_count() <= radius
    }


@pytest.mark.parametrize("sieve_slots", [contamination.MAX_SIEVE_SLOTS, 64, 2])
def test_detected_leaks_match_brute_force(spark, as_at_scale, sieve_slots):
    items = [
        generate_text(f"item {size}", size) for size in (5, 12, 30, 60, 60 + 64)
    ] + ["ha " * 20]
    texts = [generate_text("clean", 100), "ha " * 300]
    for i, item in enumerate(items):
        words = item.split()
        variants = [
            item,
            item.upper(),
            replace_words(item, 0),
            replace_words(item, 9),
            replace_words(item, 9, 40),
        ]
        variants += [
            " ".join(words[3:]),
            " ".join(words[:9] + ["new"] + words[9:]),
            item[:40],
        ]
        for variant in variants:
            texts += [
                variant,
                f"{generate_text(i, 30)}.\n{variant}",
                f"{variant}, {generate_text(i, 30)} {variant} end",
            ]
    expected = {
        (doc_id, item_id): similarity
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (similarity := max_window_similarity(text, item)) >= 0.8
    }
    with mock.patch.object(contamination, "MAX_SIEVE_SLOTS", sieve_slots):
        docs_df = documents(spark, enumerate(texts))
        result = mark_contaminated(
            docs_df, benchmark(spark, enumerate(items))
        ).collect()
    leaks = {
        (row.doc_id, leak.item_id): leak.similarity
        for row in result
        for leak in row.leaks
    }
    assert leaks == expected
    assert min(expected.values()) < 0.85 and not all(row.contaminated for row in result)


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    item = generate_text("item", 20)
    long_item = generate_text("book", 20_000)
    items = [
        (None, item),
        (None, item),
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "yes"),
        (5, long_item),
    ]
    rows = [(1, None), (2, ""), (3, "?"), (4, "Yes."), (5, "yes and no")]
    rows += [
        (None, item),
        (None, item),
        (6, f"{generate_text(0, 50_000)} {item} {long_item} {item}"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "leaks", "item_id", "length"
    )
    result = mark_contaminated(
        docs_df, add_conflicting_columns(benchmark(spark, items), "length")
    ).collect()
    assert len(result) == len(rows) and {row.item_id for row in result} == {"mine"}
    assert Counter((row.doc_id, *row.leaks) for row in result if row.contaminated) == {
        (4, (4, 1, 0)): 1,
        (None, (None, 1, 0)): 2,
        (6, (None, 1, 50_000), (5, 1, 50_020)): 1,
    }


def test_repeated_long_item_is_reported_once(spark):
    # Nearly every window of this text is similar to the item, and 30,000 of them are distinct.
    long_item = generate_text("book", 30_000)
    docs_df = documents(spark, [(1, f"Preface. {long_item} {long_item} {long_item}")])
    assert mark_contaminated(
        docs_df, benchmark(spark, [(7, long_item)])
    ).first().leaks == [(7, 1, 1)]


def test_finds_all_equal_length_items_in_benchmark_dump(spark):
    items = [generate_text(f"item {i}", 40) for i in range(300)]
    docs_df = documents(
        spark, [(1, "\n".join(items)), (2, generate_text("clean", 5_000))]
    )
    # Shrink the sieve to about ten shingles per slot.
    with (
        mock.patch.object(contamination, "MAX_SIEVE_SLOTS", 1024),
        mock.patch.object(
            contamination, "scratch_table", wraps=scratch_table
        ) as scratch_table_spy,
    ):
        dump_row, clean_row = sorted(
            mark_contaminated(docs_df, benchmark(spark, enumerate(items))).collect()
        )
    assert (
        dump_row.leaks == [(i, 1, 40 * i) for i in range(300)]
        and not clean_row.contaminated
    )
    scratch_tables = {name: df for (df, name), _ in scratch_table_spy.call_args_list}
    assert scratch_tables["passages"].filter("document.doc_id = 2").isEmpty()


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(0, 20))]
    assert not mark_contaminated(documents(spark, []), benchmark(spark, rows)).collect()
    result_df = mark_contaminated(documents(spark, rows), benchmark(spark, []))
    assert result_df.first()[2:] == ([], False)
