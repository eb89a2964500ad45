"""Test reading CSV files and part-file directories. All records, valid or malformed, are synthetic."""

import csv
import io
import random
import re

import pytest

from daybook.session import scratch_table
from daybook.sources import csv_records
from daybook.sources.csv_files import (
    BrokenFileError,
    catching_malformed_records,
    normalize_column_names,
    read_as_text,
)
from daybook.sources.formats import CSV, PARQUET
from tests.comparing import assert_same_rows
from tests.settings import session_option


@pytest.fixture(params=["file", "folder"])
def read(request, spark, tmp_path):
    """Return a helper that writes CSV text as a file or single-part directory and reads it back."""

    def write_and_read(text: str, required=()):
        path = tmp_path / "input.csv"
        file_path = path if request.param == "file" else path / "part-0.csv"
        file_path.parent.mkdir(exist_ok=True)
        file_path.write_bytes(text.encode())
        return read_as_text(spark, str(path), required)

    return write_and_read


@pytest.fixture
def split_every(spark, monkeypatch):
    """Return a helper that sets the CSV split size in bytes without affecting Parquet reads."""

    def set_split_size(split_bytes: int) -> None:
        def materialize_lines(lines_df, purpose):
            with session_option(
                spark, "spark.sql.files.maxPartitionBytes", split_bytes
            ):
                assert lines_df.rdd.getNumPartitions() > 5
                return scratch_table(lines_df, purpose)

        monkeypatch.setattr(csv_records, "scratch_table", materialize_lines)

    return set_split_size


def collect_in_file_order(df) -> list[tuple]:
    return [row[1:] for row in sorted(df.collect())]


def generate_edge_case_rows(count: int) -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        " ",
        "a",
        "é📦",
        '",',
        ',"',
    ]
    return [
        (
            str(index),
            *(
                "".join(rng.choices(fragments, k=rng.randrange(9))) or None
                for _ in range(2)
            ),
        )
        for index in range(count)
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_quotes_blank_lines_and_short_records(read, end):
    lines = [
        '"A", B ,c.d',
        '01,"x ""y"", z",12"',
        "",
        " \t",
        "2",
        '3,"a\nb",a\\b',
        ',,""',
    ]
    df = read(end.join(["\ufeff", " " * 5000, *lines, ""]))
    assert df.columns == ["line_id", "a", "b", "c.d"]
    assert collect_in_file_order(df) == [
        ("01", 'x "y", z', '12"'),
        ("2", None, None),
        ("3", "a\nb", "a\\b"),
        (None, None, None),
    ]


@pytest.mark.parametrize("record", ["1,2,3,4", "1,2,3,", '"open,2,3', '"a"b,2,3'])
def test_malformed_record_raises(read, record):
    with pytest.raises(Exception, match="input.csv"):
        read(f"a,b,c\n1,2,3\n{record}\n").collect()


def test_error_lists_all_missing_columns(read):
    with pytest.raises(ValueError, match="input.csv lacks required columns: b, z"):
        read("A,extra\n", required=["z", "a", "b"])
    with pytest.raises(ValueError, match="lacks required columns: a"):
        read("", required=["a"])


def test_header_only_file_returns_no_rows(read):
    assert read("a,b\n").collect() == []


def test_conflicting_column_names_are_made_unique():
    names = normalize_column_names([" Note", "note ", "", "run_date", "note_2"])
    assert names == ["note", "note_2", "_3", "run_date_4", "note_2_5"]


@pytest.mark.parametrize("split_bytes", [23, 400])
def test_handles_split_boundaries_inside_quoted_fields(
    spark, split_every, tmp_path, split_bytes
):
    rows = [
        *generate_edge_case_rows(80),
        ("long", "no quotes\n" * 90, None),
        ("stray", 'a"b', "\n"),
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("n", "a", "b"), *rows[:-1]])
    path = tmp_path / "input.csv"
    path.write_bytes((buffer.getvalue() + 'stray,a"b,"\n"').encode())
    split_every(split_bytes)
    assert collect_in_file_order(read_as_text(spark, str(path))) == rows


@pytest.mark.parametrize("ending", ["3,fine\n", '3,"quoted"\n'])
def test_error_identifies_record_with_unclosed_quote_in_last_field(
    read, split_every, ending
):
    split_every(60)
    with pytest.raises(
        BrokenFileError, match='record: 1,"stray'
    ), catching_malformed_records():
        read('a,b\n0,"sound\nrecord"\n1,"stray\n' + "2,fine\n" * 50 + ending).collect()


def test_accepts_long_quoted_multiline_record(read, split_every):
    split_every(50_000)
    note = "2,fine\n" * 50_000
    assert collect_in_file_order(read(f'a,b\n1,"{note}"\n3,last')) == [
        ("1", note),
        ("3", "last"),
    ]


def test_quote_filter_is_pushed_down_before_window(spark, tmp_path, capsys):
    lines_df = spark.createDataFrame(
        [], "part string, split bigint, row bigint, text string"
    )
    csv_records.find_header_and_multiline_rows(
        PARQUET.replace(lines_df, str(tmp_path))
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert 'StringContains(text,")' in plan and not re.search(
        r"(Exchange|Window)\n.*text#", plan
    )


def test_lines_with_quotes_are_scanned_and_shuffled_once(
    spark, tmp_path, configure, capsys
):
    configure("spark.sql.adaptive.enabled", False)
    lines_df = spark.createDataFrame(
        [], "part string, split bigint, row bigint, text string"
    )
    csv_records.find_header_and_multiline_rows(
        PARQUET.replace(lines_df, str(tmp_path))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    for part_number, count in ((9, 1), (10, 3), (11, 2)):
        (tmp_path / f"part-{part_number}.csv").write_text(
            "a\n" + f"{part_number}\n" * count
        )
    rows = collect_in_file_order(read_as_text(spark, str(tmp_path)))
    assert [int(part_number) for part_number, in rows] == [9, 10, 10, 10, 11, 11]


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("a,b\n1,2\n")
    (tmp_path / "part-1.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match=r"(?s)part-\d.csv.*header does not conform"):
        read_as_text(spark, str(tmp_path)).collect()


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    control_char_rows = [("#", "a\rb", "\r"), ("\x00", '\x00"', '"\x00')]
    df = spark.createDataFrame(
        generate_edge_case_rows(200) + control_char_rows, ["n", "a", "b"]
    )
    path = str(tmp_path / "rows")
    assert_same_rows(CSV.replace(df, path), df)
    assert_same_rows(read_as_text(spark, path).drop("line_id"), df)
