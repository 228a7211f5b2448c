"""Paths on Hadoop-compatible file systems, and staging directories for atomic writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from spanhouse.errors import StoreError

_BUFFER_BYTES = 1 << 20


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def glob(self, pattern: str) -> list[Location]:
        """List the paths under this directory that match ``pattern``, sorted by name."""
        statuses = self._system.globStatus((self / pattern)._path) or []
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def write(self, content: bytes = b"") -> None:
        """Write a small file, such as a marker or a header."""
        with closing(self._system.create(self._path)) as stream:
            stream.write(content)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, failing if the target already exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise StoreError(
                f"cannot create {target}: it exists already, or is not writable"
            )

    def concatenate(self, parts: Sequence[Location]) -> None:
        """Create this file by concatenating non-empty ``parts``, which may be deleted as a result.

        Uses the file system's native concat where supported (HDFS relinks the blocks), and
        otherwise falls back to a streaming copy.
        """
        if self._system.hasPathCapability(self._path, "fs.capability.paths.concat"):
            paths = self.spark.sparkContext._gateway.new_array(
                self._hadoop("fs.Path"), len(parts)
            )
            for index, part in enumerate(parts):
                paths[index] = part._path
            self.write()
            self._system.concat(self._path, paths)
            return
        with closing(self._system.create(self._path)) as output_stream:
            for part in parts:
                with closing(self._system.open(part._path)) as input_stream:
                    self._hadoop("io.IOUtils").copyBytes(
                        input_stream, output_stream, _BUFFER_BYTES
                    )

    @contextmanager
    def workspace(self) -> Iterator[Workspace]:
        """Yield a temporary subdirectory that is deleted recursively on exit."""
        temp_dir = Workspace(self)
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._path, True)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    @cached_property
    def _path(self) -> JavaObject:
        return self._hadoop("fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class Workspace(Location):
    """A uniquely named temporary directory whose contents belong only to the current run."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent}/unfinished-{uuid.uuid4().hex}")

    def discard(self, name: str) -> None:
        """Delete a file or subdirectory from this workspace."""
        self._system.delete((self / name)._path, True)
