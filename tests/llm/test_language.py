"""Tests for compression-based language identification and rejection of unidentified text."""

import pytest
from daybook.llm.language import (
    PASSAGE_CHARS,
    drop_unidentified,
    identify_language,
    train_dictionaries,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (doc_id, generate_text(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [(None, None, "aa"), (100, "no label", None), (101, "", "mute")]
    return documents(spark, rows, "lang string")


@pytest.fixture(scope="module")
def dictionaries(examples):
    return train_dictionaries(examples)


def test_dictionaries_are_size_bounded_and_deterministic(examples):
    small_dictionaries = train_dictionaries(examples, sample_size=10)
    assert small_dictionaries == train_dictionaries(
        examples.repartition(5), sample_size=10
    )
    assert small_dictionaries.keys() == SYLLABLES.keys()
    assert all(
        len(dictionary.decode()) <= 10 * (PASSAGE_CHARS + 1)
        for dictionary in small_dictionaries.values()
    )


def test_handles_edge_case_rows_long_text_and_conflicting_columns(spark, dictionaries):
    # The long text starts in one language and switches to another.
    long_text = f"{generate_text(0, 20_000, 'aa')} {generate_text(0, 60_000, 'cc')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15 ²"),
        (4, "Γειά σου κόσμε"),
        (5, long_text),
    ]
    rows += [(None, generate_text("new", 30, "bb").upper())] * 2
    docs_df = add_conflicting_columns(documents(spark, rows), "score")
    result = identify_language(docs_df, dictionaries).collect()
    assert [
        (row.lang_pred, row.score > 0, row.rejected, row.digest) for row in result
    ] == [
        *[("und", False, True, "mine")] * 3,
        ("aa", False, True, "mine"),
        ("cc", True, False, "mine"),
        *[("bb", True, False, "mine")] * 2,
    ]
    identified_rows = drop_unidentified(docs_df, dictionaries).collect()
    assert [(row.doc_id, row.score) for row in identified_rows] == [
        (5, "mine"),
        *[(None, "mine")] * 2,
    ]


def test_single_language_must_outperform_no_dictionary_baseline(spark, dictionaries):
    docs_df = documents(spark, [(1, generate_text("new", 50)), (2, "Γειά σου κόσμε")])
    result = identify_language(docs_df, {"aa": dictionaries["aa"]}).collect()
    assert [row.rejected for row in result] == [False, True]


def test_handles_empty_inputs(spark, examples, dictionaries):
    assert train_dictionaries(examples.limit(0)) == {}
    assert identify_language(documents(spark, [(1, "word")]), {}).first()[2:] == (
        "und",
        0,
        True,
    )
    assert not identify_language(documents(spark, []), dictionaries).collect()
