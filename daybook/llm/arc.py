"""Convert legacy ARC files (versions 1 and 2) to WARC records.

An ARC record is a header line ending in the block length, followed by the content block. The first
record, ``filedesc://``, declares the version, which determines the fields of subsequent headers.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote_from_bytes

from pyspark.sql import Column, DataFrame, SparkSession

from daybook.llm.archive_streams import ArchiveFormat, read_up_to
from daybook.llm.warc import (
    RECORD_SCHEMA,
    digest,
    mark_revisits,
    split_http,
    write_warc,
)

# Legacy crawlers left spaces in URLs and content types, and wrote variable-length timestamps.
_HEADER_PREFIX_PATTERN = rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<mime>.*)"
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    b"1": re.compile(_HEADER_PREFIX_PATTERN + _LENGTH_PATTERN),
    # Version 2 adds the result code, checksum, redirect location, offset and file name.
    b"2": re.compile(
        _HEADER_PREFIX_PATTERN + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+" + _LENGTH_PATTERN
    ),
}
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_MISSING_IP_VALUES = (b"0", b"0.0.0.0", b"-")


def convert_arc(
    archives_df: DataFrame, output_dir: str, precedence: Column | None = None
) -> None:
    """Convert ARC archives to WARC files with deduplicated payloads; see ``mark_revisits``."""
    write_warc(mark_revisits(parse_arc(archives_df), precedence), output_dir)


def convert_arc_files(
    spark: SparkSession, path: str, output_dir: str, precedence: Column | None = None
) -> None:
    """Convert an ARC file or a directory of ARC files to WARC; see ``convert_arc``."""
    write_warc(mark_revisits(read_arc(spark, path), precedence), output_dir)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read an ARC file or a directory of ARC files, of any size; see ``parse_arc``.

    If a file is truncated immediately after a line's leading "http", that line is dropped.
    """
    return _ARC_FORMAT.from_files(spark, path)


def parse_arc(archives_df: DataFrame) -> DataFrame:
    """Parse the plain or gzipped ARC ``content`` of each ``path`` into WARC records.

    The version block maps to ``warcinfo``, HTTP captures to ``response``, and other captures to
    ``resource``. Record IDs are derived deterministically from the path, offset and block. Invalid
    dates become ``UNKNOWN_DATE``. Corrupt data is preserved: blocks shorter than their declared
    length are marked as truncated, and unparseable lines are emitted as a ``metadata`` record.
    Only corrupt gzip data raises an error, which includes the path.

    Null or empty content yields no records, and a null path is treated as an empty string. There
    is no record size limit. Duplicate rows yield duplicate records, empty input yields an empty
    result, and extra columns are ignored.
    """
    return _ARC_FORMAT.from_table(archives_df)


def _convert_arc_stream(stream: BinaryIO, path: str) -> Iterator[dict]:
    warcinfo_id = None
    for offset, header, block in _iter_arc_records(stream):
        record = (
            _to_warc_record(header, block) if header else _build_fallback_record(block)
        )
        record_key = f"{path} {offset} {record['head']} {record['payload_digest']}"
        record["record_id"] = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
        if record["record_type"] == "warcinfo":
            warcinfo_id = record["record_id"]
            yield record | dict.fromkeys(["url", "ip_address", "payload_digest"])
        else:
            yield record | {"warcinfo_id": warcinfo_id}


def _iter_arc_records(stream: BinaryIO) -> Iterator[tuple[int, re.Match | None, bytes]]:
    """Yield ``(offset, header, block)`` for each record.

    Consecutive unparseable lines are yielded as one block with a header of ``None``.
    """
    header_pattern = HEADER_PATTERNS[b"1"]
    unparsed_bytes = bytearray()
    for line in stream:
        is_file_header = line.startswith(b"filedesc:")
        header = (
            HEADER_PATTERNS[b"1"] if is_file_header else header_pattern
        ).fullmatch(line)
        if not header:
            if unparsed_bytes or line.strip():
                unparsed_bytes += line
            continue
        offset = stream.tell() - len(line)
        if unparsed_bytes:
            yield offset - len(unparsed_bytes), None, bytes(unparsed_bytes)
            unparsed_bytes.clear()
        block = read_up_to(stream, int(header["length"]))
        if is_file_header:
            header_pattern = HEADER_PATTERNS.get(block[:1], HEADER_PATTERNS[b"1"])
        yield offset, header, block
    if unparsed_bytes:
        yield stream.tell() - len(unparsed_bytes), None, bytes(unparsed_bytes)


def _to_warc_record(header: re.Match, block: bytes) -> dict:
    head, payload = split_http(block)
    if header["url"].startswith(b"filedesc:"):
        record_type = "warcinfo"
        content_type = "text/plain"
    elif head:
        record_type = "response"
        content_type = "application/http; msgtype=response"
    else:
        record_type = "resource"
        content_type = _percent_encode(b"".join(header["mime"].split()))
    return {
        "record_type": record_type,
        "date": _to_iso_timestamp(header["date"]),
        "url": _percent_encode(header["url"]),
        "ip_address": (
            None
            if header["ip"] in _MISSING_IP_VALUES
            else _percent_encode(header["ip"])
        ),
        "truncated": "unspecified" if len(block) < int(header["length"]) else None,
        "payload_digest": digest(payload),
        "content_type": content_type,
        "head": head,
        "payload": payload,
    }


def _build_fallback_record(block: bytes) -> dict:
    return {
        "record_type": "metadata",
        "date": UNKNOWN_DATE,
        "payload_digest": digest(block),
        "content_type": "application/octet-stream",
        "head": b"",
        "payload": block,
    }


def _to_iso_timestamp(timestamp: bytes) -> str:
    parts = [
        timestamp[:4],
        *(timestamp[start : start + 2] or 0 for start in range(4, 14, 2)),
    ]
    try:
        return datetime(*map(int, parts)).isoformat() + "Z"
    except ValueError:
        return UNKNOWN_DATE


def _percent_encode(field: bytes) -> str:
    """Percent-encode spaces, control characters and non-ASCII bytes."""
    return quote_from_bytes(field, safe="!\"#$%&'()*+,/:;=?@[\\]^`{|}")


_ARC_FORMAT = ArchiveFormat(_convert_arc_stream, RECORD_SCHEMA, seam="\nhttp")
