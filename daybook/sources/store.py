"""Parquet tables that incremental and streaming jobs update together in atomic increments.

An increment writes new folders and commits them in a single journal entry. Until the commit,
readers see the previous snapshot, so a job can fail at any point and safely retry the increment.
Data is never overwritten, and every earlier snapshot remains readable.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from daybook.session import create_empty_df
from daybook.sources.journal import Journal
from daybook.sources.storage import Location

MAX_FOLDERS_PER_TABLE = 16

# Above this many keys, a read pushes down a min/max range filter instead of an IN list.
MAX_PUSHED_KEYS = 1_000

_INCREMENT = "_increment"
_REMOVED = "_removed"


@dataclass(frozen=True)
class StoredTable:
    """A table definition. Tables with ``keys`` support upserts; others, append or overwrite.

    Files are sorted by the ``indexed_by`` column and have a Bloom filter on it, so lookups on
    that column skip row groups and pages with no matching values.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    indexed_by: str | None = None

    @cached_property
    def stored_schema(self) -> StructType:
        metadata_ddl = f", {_INCREMENT} bigint, {_REMOVED} boolean" if self.keys else ""
        return StructType.fromDDL(self.schema + metadata_ddl)


class Snapshot:
    """A point-in-time view of a store's tables, with metadata on applied input in ``notes``."""

    def __init__(self, root: Location, entry: dict):
        self.spark = root.spark
        self.folders: dict[str, list[str]] = entry.get("folders", {})
        self.notes: dict[str, Any] = entry.get("notes", {})
        self._root = root

    def read(self, table: StoredTable, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally semi-joined to ``matching`` on all of the latter's columns."""
        folders = self.folders.get(table.name, [])
        df = self._scan(table, folders)
        if matching is not None and folders:
            if table.indexed_by in matching.columns:
                df = df.filter(_build_pruning_filter(matching, table.indexed_by))
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        return self._visible(
            table, _latest_per_key(table, df) if len(folders) > 1 else df
        )

    def read_all_versions(self, table: StoredTable) -> DataFrame:
        """Read a keyed table including superseded rows, avoiding the deduplication shuffle."""
        return self._visible(table, self._scan(table, self.folders.get(table.name, [])))

    def _scan(self, table: StoredTable, folders: list[str]) -> DataFrame:
        schema = table.stored_schema
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [f"{self._root.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    @staticmethod
    def _visible(table: StoredTable, df: DataFrame) -> DataFrame:
        return (
            df.filter(~col(_REMOVED)).drop(_INCREMENT, _REMOVED) if table.keys else df
        )


class Increment(Snapshot):
    """An open transaction on a snapshot. Each write returns the rows that it stored."""

    def __init__(self, root: Location, entry: dict, number: int):
        super().__init__(root, entry)
        self.number = number

    def append(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Append rows to a table without keys."""
        return self._add(table, df, lit(False))

    def upsert(
        self, table: StoredTable, df: DataFrame, remove_if: Column | None = None
    ) -> DataFrame:
        """Insert, update or delete one row per key. Call at most once per table per increment."""
        return self._add(table, df, lit(False) if remove_if is None else remove_if)

    def replace(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Overwrite the table's contents with ``df``."""
        self.folders[table.name] = []
        return self._add(table, df, lit(False))

    def _add(self, table: StoredTable, df: DataFrame, is_deleted: Column) -> DataFrame:
        """Write ``df`` to a new folder, periodically compacting small ones to keep reads cheap."""
        versioned_df = df.withColumns(
            {_INCREMENT: lit(self.number), _REMOVED: is_deleted}
        )
        folder = self._write(table, versioned_df)
        self.folders.setdefault(table.name, []).append(folder)
        if len(self.folders[table.name]) > MAX_FOLDERS_PER_TABLE:
            self._merge_newest(table)
        return self._visible(table, self._scan(table, [folder]))

    def _merge_newest(self, table: StoredTable) -> None:
        """Compact the newest folders, stopping before one that is over twice their combined size.

        A large folder is therefore rewritten only once later changes reach half its size.
        """
        folders = self.folders[table.name]
        sizes = [(self._root / folder).size() for folder in folders]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_df = _latest_per_key(table, self._scan(table, folders[start:]))
        if table.keys and start == 0:
            compacted_df = compacted_df.filter(~col(_REMOVED))
        folders[start:] = [self._write(table, compacted_df)]

    def _write(self, table: StoredTable, df: DataFrame) -> str:
        folder = f"{table.name}/{self.number:012d}-{uuid.uuid4().hex}"
        df, options = df.to(table.stored_schema), {}
        if table.indexed_by:
            df = df.sortWithinPartitions(table.indexed_by)
            bloom_flags = (f"enabled#{table.indexed_by}", "adaptive.enabled")
            options = {f"parquet.bloom.filter.{flag}": True for flag in bloom_flags}
        df.write.options(**options).parquet(f"{self._root.path}/{folder}")
        return folder


class Store:
    """A set of tables under one root directory, with a journal of committed increments."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        self._journal = Journal(self._root / "journal")

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self._root, self._journal.latest())

    def history(self) -> list[Snapshot]:
        """Return the snapshot after each increment, oldest first."""
        entries = map(self._journal.read, range(self._journal.length))
        return [Snapshot(self._root, entry) for entry in entries]

    def superseded(self, retained: Iterable[Snapshot] = ()) -> list[str]:
        """List deletable folders, referenced by neither the latest nor a ``retained`` snapshot."""

        def get_folders(snapshots: Iterable[Snapshot]) -> set[str]:
            return {
                name
                for s in snapshots
                for names in s.folders.values()
                for name in names
            }

        unreferenced = get_folders(self.history()) - get_folders(
            [self.latest(), *retained]
        )
        return [(self._root / name).path for name in sorted(unreferenced)]

    @contextmanager
    def increment(self) -> Iterator[Increment]:
        """Open an increment and atomically commit its writes and notes if the block succeeds."""
        increment = Increment(self._root, self._journal.latest(), self._journal.length)
        yield increment
        self._journal.append({"folders": increment.folders, "notes": increment.notes})


def _latest_per_key(table: StoredTable, df: DataFrame) -> DataFrame:
    """Return the latest row for each key, including tombstones."""
    if not table.keys:
        return df
    value_columns = [name for name in df.columns if name not in table.keys]
    latest = max_by(struct(*value_columns), _INCREMENT).alias("latest")
    return df.groupBy(*table.keys).agg(latest).select(*table.keys, "latest.*")


def _build_pruning_filter(df: DataFrame, col_name: str) -> Column:
    """Build a pushdown predicate that matches every non-null value of ``col_name`` in ``df``."""
    keys_df = df.select(col_name).dropna()
    keys = [row[0] for row in keys_df.distinct().take(MAX_PUSHED_KEYS + 1)]
    if len(keys) <= MAX_PUSHED_KEYS:
        return col(col_name).isin(keys)
    return col(col_name).between(*keys_df.agg(F.min(col_name), F.max(col_name)).first())
