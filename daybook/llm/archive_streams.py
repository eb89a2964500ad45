"""Stream archives from files or a DataFrame's binary column into a record parser."""

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 * 2**20

# An archive's path and its content as ordered byte chunks.
_Archive = tuple[str, Iterator[bytes]]
_Rows = Iterator[tuple[str, bytes]]


@dataclass(frozen=True)
class ArchiveFormat:
    """An archive format, defined by its parser, output schema and chunk delimiter.

    ``parse`` takes an archive's stream and path and yields records matching ``schema``, including
    ``head`` and ``payload``. ``seam`` is a delimiter that appears between most records and never
    ends a valid archive. It may also appear within records, as it only controls file chunking.
    """

    parse: Callable[[BinaryIO, str], Iterator[dict]]
    schema: str
    seam: str

    def from_table(self, archives_df: DataFrame) -> DataFrame:
        """Parse records from each row's plain or gzipped ``content``, treating null as empty."""

        def iter_row_archives(rows: _Rows) -> Iterator[_Archive]:
            return ((path, iter([content])) for path, content in rows)

        return self._records(archives_df, iter_row_archives)

    def from_files(self, spark: SparkSession, path: str) -> DataFrame:
        """Read records from files of any size on any filesystem, without buffering whole files.

        Spark's text reader splits each file on ``seam``, and the chunks are reassembled during
        parsing. A ``.gz`` file is decompressed in a single task. Other files may span several
        input splits, so their chunks are repartitioned by path and sorted back into order.
        """

        def reassemble_files(rows: _Rows) -> Iterator[_Archive]:
            delimiter = self.seam.encode()
            for file_path, chunks in groupby(rows, itemgetter(0)):
                yield file_path, (
                    delimiter + chunk if i else chunk
                    for i, (_, chunk) in enumerate(chunks)
                )

        chunks_df = spark.read.text(path, lineSep=self.seam).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split",
            "CAST(value AS binary) AS content",
        )
        is_gzipped = col("path").endswith(".gz")
        sorted_chunks_df = (
            chunks_df.where(~is_gzipped)
            .withColumn("row", monotonically_increasing_id())
            .repartition("path")
            .sortWithinPartitions("path", "split", "row")
        )
        gzip_records_df = self._records(chunks_df.where(is_gzipped), reassemble_files)
        return gzip_records_df.union(self._records(sorted_chunks_df, reassemble_files))

    def _records(
        self, df: DataFrame, group_chunks: Callable[[_Rows], Iterator[_Archive]]
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(self.schema))

        def parse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                (path.as_py() or "", content.as_py() or b"")
                for batch in batches
                for path, content in zip(*batch.columns)
            )
            records, buffered_bytes = [], 0
            for path, chunks in group_chunks(rows):
                for record in self._parsed(path, chunks):
                    records.append(record)
                    buffered_bytes += (
                        len(record["head"]) + len(record["payload"]) + 1024
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

        return df.select("path", "content").mapInArrow(parse_partition, self.schema)

    def _parsed(self, path: str, chunks: Iterator[bytes]) -> Iterator[dict]:
        stream = io.BufferedReader(_ChunkReader(chunks))
        is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
        try:
            yield from self.parse(gzip.open(stream) if is_gzipped else stream, path)
        except (EOFError, OSError, ValueError, zlib.error) as error:
            raise ValueError(f"Cannot read the archive {path}: {error}") from error


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes or until EOF, in chunks so a corrupt length cannot over-allocate."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


class _ChunkReader(io.RawIOBase):
    """A readable stream that lazily consumes an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self.waiting = map(io.BytesIO, chunks)
        self.current = io.BytesIO()
        self.position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.position

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self.current.readinto(buffer)) and (
            next_chunk := next(self.waiting, None)
        ):
            self.current = next_chunk
        self.position += bytes_read
        return bytes_read
