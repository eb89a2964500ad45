"""Test that lines repeated across many documents are retained in only one document."""

from collections import Counter
from daybook.llm.repeated_lines import drop_repeated_lines
from tests.llm.corpus import documents, add_conflicting_columns

FOOTER = "All rights reserved."


def test_line_deduplication_boundary_conditions(spark, as_at_scale):
    short_line = "😀" * 19
    two_doc_line = "only two documents hold this"
    accented_line = "été is not the same as ÉTÉ"
    texts = {
        1: f"{FOOTER}\n{short_line}\n{two_doc_line}\n{two_doc_line}\n{accented_line}\n\t{FOOTER.upper()}\r\n",
        2: f"{short_line}\n{two_doc_line}\n{accented_line}\n\x0b {FOOTER}",
        3: f"{short_line}\n{accented_line.upper()}\n\xa0{FOOTER}",
        4: f"{FOOTER}\n{FOOTER}",
    }
    assert len(FOOTER) == 20
    assert sorted(drop_repeated_lines(documents(spark, texts.items())).collect()) == [
        (1, f"{short_line}\n{two_doc_line}\n{two_doc_line}\n{accented_line}\n", 7, 2),
        (2, f"{short_line}\n{two_doc_line}\n{accented_line}", 4, 1),
        (3, texts[3], 3, 0),
        (4, texts[4], 2, 0),
    ]


def test_edge_case_rows_long_text_and_conflicting_columns(spark):
    long_text = f"{FOOTER}\nown\n" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, FOOTER),
        (3, FOOTER),
        (3, FOOTER),
        (3, long_text),
        (4, FOOTER),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "n_lines", "line")
    result_df = drop_repeated_lines(docs).select(
        "doc_id", "text", "n_lines", "n_dropped", "line"
    )
    assert Counter(row[:4] for row in result_df.collect() if row.line == "mine") == {
        (1, "", 1, 0): 1,
        (2, "", 1, 0): 1,
        (None, "", 1, 1): 1,
        (3, "", 1, 1): 2,
        (3, "own\n" * 50_000, 100_001, 50_000): 1,
        (4, FOOTER, 1, 0): 1,
    }


def test_empty_table(spark):
    result_df = drop_repeated_lines(documents(spark, []))
    assert (
        result_df.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        and not result_df.collect()
    )
