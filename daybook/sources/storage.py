"""Directory listings and small metadata files, accessed through the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._system.isDirectory(self._path)

    def names(self) -> Iterator[str]:
        """Yield the non-hidden names in this directory, or nothing if it doesn't exist."""
        if not self.exists():
            return
        statuses = self._system.listStatusIterator(self._path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith((".", "_")):
                yield name

    def first_line(self) -> str | None:
        """Return the first line of this UTF-8 file, or None if the file is empty."""
        java_io = self.spark._jvm.java.io
        stream = self._system.open(self._path)
        try:
            return java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        finally:
            stream.close()

    def growing_starts(self) -> Iterator[bytes]:
        """Yield exponentially longer prefixes of this file, ending with the whole file."""
        size = 2**12
        while True:
            with closing(self._system.open(self._path)) as stream:
                prefix = bytes(stream.readNBytes(size))
            yield prefix
            if len(prefix) < size:
                return
            size *= 8

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def add_file(self, name: str, line: str) -> None:
        """Atomically create a single-line file in this directory."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        target = self / name
        stream = self._system.create(temp_file._path, True)
        try:
            stream.write(line.encode())
        finally:
            stream.close()
        temp_file.rename(target)

    def write_joined(self, parts: Iterable["Location"]) -> None:
        """Concatenate ``parts`` into a new file at this path, streaming through a small buffer."""
        io_utils = self.spark._jvm.org.apache.hadoop.io.IOUtils
        with closing(self._system.create(self._path, False)) as target:
            for part in parts:
                with closing(part._system.open(part._path)) as source:
                    io_utils.copyBytes(source, target, 2**20, False)

    def rename(self, target: "Location") -> None:
        """Move this file to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"Cannot create {target.path}")
