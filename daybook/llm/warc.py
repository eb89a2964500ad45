"""Read, deduplicate and write WARC 1.1 records.

Each record is a row with the columns in ``HEADERS`` plus its content block, split into ``head``
(the HTTP header for responses, otherwise empty) and ``payload``.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    struct,
    when,
)

from daybook.llm.archive_streams import ArchiveFormat, read_up_to
from daybook.llm.documents import unique_column_name
from daybook.llm.groups import with_group_totals
from daybook.sources.storage import Location

# Maps each string column to its WARC header field.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = (
    ", ".join(f"{name} string" for name in HEADERS) + ", head binary, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONCURRENT_RENAMES = 32


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a WARC file or directory, with the same output as ``parse_warc``. Files can be any size."""
    return _WARC_FORMAT.from_files(spark, path)


def parse_warc(archives_df: DataFrame) -> DataFrame:
    """Parse plain or gzipped ``content`` into records, with the integrity check result in ``intact``.

    Null or empty content yields no records. Non-WARC content raises an error naming its ``path``.
    """
    return _WARC_FORMAT.from_table(archives_df)


def mark_revisits(
    records_df: DataFrame, priority: Column | None = None, min_payload_bytes: int = 0
) -> DataFrame:
    """Deduplicate responses by payload digest, converting duplicates to empty-payload revisits.

    The record with the highest ``priority`` (by default, the latest date) is kept. Nulls rank lowest
    and ties go to the largest record ID; all copies of that same record are kept. Truncated payloads,
    payloads under ``min_payload_bytes``, other record types and other columns are unchanged.
    """
    dedup_key_col = unique_column_name()
    sort_key_col = unique_column_name()
    canonical_col = unique_column_name()
    is_eligible = (
        (col("record_type") == "response")
        & col("truncated").isNull()
        & (F.length("payload") >= min_payload_bytes)
    )
    rank = col("date") if priority is None else priority
    dedup_key = coalesce(when(is_eligible, col("payload_digest")), "record_id", lit(""))
    keyed_df = records_df.withColumns(
        {
            dedup_key_col: dedup_key,
            sort_key_col: struct(rank.alias("rank"), "record_id", "url", "date"),
        }
    )
    grouped_df = with_group_totals(
        keyed_df,
        [dedup_key_col],
        [F.max(sort_key_col).alias(canonical_col)],
        "record_id",
    )
    is_revisit = is_eligible & (col("record_id") != col(f"{canonical_col}.record_id"))
    revisit_values = {
        "record_type": lit("revisit"),
        "profile": lit(REVISIT_PROFILE),
        "refers_to": col(f"{canonical_col}.record_id"),
        "refers_to_url": col(f"{canonical_col}.url"),
        "refers_to_date": col(f"{canonical_col}.date"),
        "payload": lit(b""),
    }
    updates = {
        name: when(is_revisit, value).otherwise(col(name))
        for name, value in revisit_values.items()
    }
    return grouped_df.withColumns(updates).drop(
        dedup_key_col, sort_key_col, canonical_col
    )


def write_warc(records_df: DataFrame, path: str, records_per_file: int = 5_000) -> None:
    """Write ``.warc.gz`` files, one gzip member per record, to the new directory ``path``.

    Null header fields are omitted, a null head or payload is written as empty, and extra columns are
    ignored. Uses Spark's writer, so any filesystem works and failed tasks leave no partial files.
    """
    header_lines = [concat(lit(f"{field}: "), name) for name, field in HEADERS.items()]
    header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines).cast("binary")
    block = concat(*[coalesce(part, lit(b"")) for part in ("head", "payload")])

    @arrow_udf("binary")
    def compress_records(headers: pa.Array, blocks: pa.Array) -> pa.Array:
        members = (
            _compress_record(head.as_py(), body.as_py())
            for head, body in zip(headers, blocks)
        )
        return pa.array([member[:-1] for member in members], pa.binary())

    # The text writer appends a separator to each row, which restores the member's trailing zero byte.
    members_df = records_df.select(compress_records(header, block).cast("string"))
    members_df.write.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    output_dir = Location(records_df.sparkSession, path)

    def rename_to_warc(name: str) -> None:
        (output_dir / name).rename(output_dir / f"{name.removesuffix('.txt')}.warc.gz")

    with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_to_warc, list(output_dir.names())))


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest of ``content`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into HTTP header (with its blank line) and payload. Non-HTTP blocks have no header."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = re.search(rb"\n\r?\n", block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def _compress_record(header: bytes, block: bytes) -> bytes:
    """Gzip a record, ensuring a trailing zero byte. Members under 16 MiB already end in one."""
    block_headers = f"\r\nWARC-Block-Digest: {digest(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    member = gzip.compress(
        header + block_headers.encode() + block + b"\r\n\r\n", 1, mtime=0
    )
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _iter_warc_records(stream: BinaryIO, path: str) -> Iterator[dict]:
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts at byte {stream.tell() - len(line)}")
        fields = {}
        while field := stream.readline().strip():
            name, _, value = field.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", ""))
        block = read_up_to(stream, length)
        row = {name: fields.get(field.lower()) for name, field in HEADERS.items()}
        is_http = row["record_type"] in ("response", "revisit")
        head, payload = split_http(block) if is_http else (b"", block)
        digest_checks = [(fields.get("warc-block-digest"), block)]
        if row["record_type"] != "revisit":
            digest_checks.append((row["payload_digest"], payload))
        matches = [
            expected == digest(data)
            for expected, data in digest_checks
            if expected and expected[:5] == "sha1:"
        ]
        is_intact = len(block) == length and all(matches)
        yield row | {"head": head, "payload": payload, "intact": is_intact}


_WARC_FORMAT = ArchiveFormat(
    _iter_warc_records, f"{RECORD_SCHEMA}, intact boolean", seam="\nWARC/"
)
