"""Tests for lossless ARC to WARC conversion. All captures are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from unittest import mock

import pytest
from pyspark.errors import PythonException

from daybook.llm.__main__ import main
from daybook.llm.arc import (
    UNKNOWN_DATE,
    convert_arc,
    convert_arc_files,
    parse_arc,
    read_arc,
)
from daybook.llm.warc import mark_revisits, parse_warc, read_warc
from tests.llm.corpus import add_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"

# Contains every byte value, plus lines that look like record headers.
ADVERSARIAL_PAYLOAD = (
    bytes(range(256))
    + b"\ndns:a.example 0 19990101000000 text/dns 3\n\r\n\r\nWARC/1.1\r\n"
)


def record(
    url: str, block: bytes, date: str = "19961104142103", version: int = 1
) -> bytes:
    v2_fields = " 200 - - 0 old.arc" * (version - 1)
    return (
        f"{url} 192.0.2.1 {date} text/dns{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def start(version: int = 1) -> bytes:
    return record(
        "filedesc://old.arc", f"{version} 0 Test\nURL\n".encode(), version=version
    )


def make_archives_df(spark, rows):
    return spark.createDataFrame(rows, "path string, content binary")


def test_arc_v1_and_v2_records_round_trip_through_warc(spark, tmp_path):
    arc_dir = tmp_path / "old"
    warc_dir = tmp_path / "new"
    arc_dir.mkdir()
    v1_records = [
        start(),
        record("http://a.example/a b", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        record("dns:a.example", b"A"),
    ]
    v2_records = [
        start(2),
        record(
            "http://b.example/é", HTTP_HEADER + ADVERSARIAL_PAYLOAD, "200102030405", 2
        ),
        record("dns:b.example", b"A", "20011332000000", 2),
    ]
    (arc_dir / "1.arc").write_bytes(b"".join(v1_records))
    (arc_dir / "2.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    convert_arc_files(spark, str(arc_dir), str(warc_dir))

    warc_records = read_warc(spark, str(warc_dir)).collect()
    assert (
        len({row.record_id for row in warc_records if row.intact})
        == len(warc_records)
        == 6
    )
    by_url = {row.url: row for row in warc_records if row.record_type != "warcinfo"}
    assert {
        url: (r.record_type, r.date, r.head, r.payload) for url, r in by_url.items()
    } == {
        "http://a.example/a%20b": ("revisit", "1996-11-04T14:21:03Z", HTTP_HEADER, b""),
        "http://b.example/%C3%A9": (
            "response",
            "2001-02-03T04:05:00Z",
            HTTP_HEADER,
            ADVERSARIAL_PAYLOAD,
        ),
        "dns:a.example": ("resource", "1996-11-04T14:21:03Z", b"", b"A"),
        "dns:b.example": ("resource", UNKNOWN_DATE, b"", b"A"),
    }
    revisit = by_url["http://a.example/a%20b"]
    response = by_url["http://b.example/%C3%A9"]
    assert (revisit.refers_to, revisit.refers_to_url) == (
        response.record_id,
        response.url,
    )
    assert (
        base64.b32decode(revisit.payload_digest[5:])
        == hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()
    )
    assert by_url["dns:b.example"].content_type == "text/dns"
    warcinfo_ids = {
        row.record_id for row in warc_records if row.record_type == "warcinfo"
    }
    assert {row.warcinfo_id for row in by_url.values()} == warcinfo_ids

    arc_records = read_arc(spark, str(arc_dir)).collect()
    assert {row.record_id for row in arc_records} == {
        row.record_id for row in warc_records
    }

    gzip_members = []
    for file in warc_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            gzip_members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in gzip_members] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 6


def test_records_are_independent_of_file_splits(spark, tmp_path, configure):
    rng = random.Random(0)
    fragments = [ADVERSARIAL_PAYLOAD, b"\nhttp", b"\n\nhtt", b"\nWARC/", b"\r", b"text"]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(60)
    ]
    content = start() + b"".join(
        record("http://a.example/", HTTP_HEADER + payload) for payload in payloads
    )
    files = {
        "1.arc": content,
        "2.arc": content,
        "3.arc.gz": gzip.compress(content),
        "4.arc": b"",
    }
    files["misnamed.arc"] = gzip.compress(content)
    for name, file_bytes in files.items():
        (tmp_path / name).write_bytes(file_bytes)

    configure("spark.sql.files.maxPartitionBytes", 2_000)
    records = (
        read_arc(spark, str(tmp_path)).filter("record_type != 'warcinfo'").collect()
    )
    payloads_by_file = {}
    for row in records:
        payloads_by_file.setdefault(row.warcinfo_id, []).append(row.payload)
    assert list(payloads_by_file.values()) == [payloads] * 4


def test_corrupt_gzip_error_includes_file_name(spark, tmp_path):
    # This file is deliberately truncated.
    (tmp_path / "cut.arc.gz").write_bytes(
        gzip.compress(start() + record("dns:a", ADVERSARIAL_PAYLOAD))[:-20]
    )
    with pytest.raises(Exception, match="cut.arc.gz"):
        read_arc(spark, str(tmp_path)).collect()


def test_corrupt_archive_does_not_silently_lose_bytes(spark):
    # This archive is deliberately corrupt: it has unparseable lines and a truncated last record.
    content = (
        start()
        + b"stray\n\nlines\n"
        + record("http://a.example/", HTTP_HEADER + b"0123456789")[:-5]
    )
    _, unparsed, truncated = parse_arc(
        make_archives_df(spark, [("old.arc", content)])
    ).collect()
    assert (unparsed.record_type, unparsed.payload) == ("metadata", b"stray\n\nlines\n")
    assert (truncated.record_type, truncated.truncated, truncated.payload) == (
        "response",
        "unspecified",
        b"012345",
    )
    with pytest.raises(PythonException, match="Cannot read the archive cut.gz"):
        parse_arc(
            make_archives_df(spark, [("cut.gz", gzip.compress(content)[:-20])])
        ).collect()


def test_integrity_check_detects_modified_payload(spark, tmp_path):
    convert_arc(
        make_archives_df(spark, [("a", record("dns:a", b"right"))]),
        str(tmp_path / "new"),
    )
    compressed = b"".join(file.read_bytes() for file in (tmp_path / "new").glob("*.gz"))
    decompressed = gzip.decompress(compressed)
    rows = [
        ("sound", decompressed),
        ("changed", decompressed.replace(b"right", b"wrong")),
    ]
    assert [
        row.intact for row in parse_warc(make_archives_df(spark, rows)).collect()
    ] == [True, False]


def test_mark_revisits_keeps_one_response_on_ties_and_skips_small_payloads(
    spark, as_at_scale
):
    payloads = [b"same"] * 50 + [b"abc"] * 2
    content = b"".join(
        record("http://a.example/", HTTP_HEADER + payload) for payload in payloads
    )
    records_df = add_conflicting_columns(
        parse_arc(make_archives_df(spark, [("a", content)])), "original"
    )
    result = mark_revisits(records_df, min_payload_bytes=4).collect()
    assert sorted(row.payload for row in result if not row.refers_to) == [
        b"abc",
        b"abc",
        b"same",
    ]
    assert len({row.refers_to for row in result if row.record_type == "revisit"}) == 1
    assert {(row.original, row["_salt"]) for row in result} == {("mine", "mine")}


def test_handles_edge_case_rows_large_record_and_conflicting_columns(spark, tmp_path):
    large_payload = b"x" * 17 * 2**20
    duplicate_row = ("twice", record("http://b.example/", HTTP_HEADER))
    rows = [
        ("null", None),
        ("empty", b""),
        (None, record("http://a.example/", HTTP_HEADER + large_payload)),
    ]
    convert_arc(
        add_conflicting_columns(
            make_archives_df(spark, [*rows, duplicate_row, duplicate_row]), "url"
        ),
        str(tmp_path / "new"),
    )
    intact_df = read_warc(spark, str(tmp_path / "new")).filter("intact")
    sizes = intact_df.selectExpr("length(payload)", "record_type").collect()
    assert sorted(sizes) == [
        (0, "response"),
        (0, "response"),
        (len(large_payload), "response"),
    ]


def test_cli_converts_directory(spark, tmp_path):
    arc_dir = tmp_path / "old"
    warc_dir = tmp_path / "new"
    result_dir = tmp_path / "listed"
    arc_dir.mkdir()
    (arc_dir / "1.arc").write_bytes(
        start() + record("http://a.example/", HTTP_HEADER + b"page")
    )
    dir_args = [
        f"--data-dir={arc_dir}",
        f"--output-dir={warc_dir}",
        f"--result-dir={result_dir}",
    ]
    with mock.patch("daybook.jobs.build_session", return_value=spark):
        main(["convert_archives", *dir_args])
    records = (
        spark.read.parquet(str(result_dir)).select("record_type", "intact").collect()
    )
    assert sorted(records) == [("response", True), ("warcinfo", True)]
    assert list(warc_dir.glob("*.warc.gz"))


def test_handles_empty_input(spark, tmp_path):
    convert_arc(make_archives_df(spark, []), str(tmp_path / "new"))
    assert not read_warc(spark, str(tmp_path / "new")).collect()
