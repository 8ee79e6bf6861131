"""Folder operations on any file system available through the session's Hadoop configuration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """Hadoop FileSystem wrapper for listing, renaming and small text files, not table data I/O."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        """Return the full path of an entry in this folder."""
        return f"{self.location.rstrip('/')}/{name}"

    def absolute(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._file_system.makeQualified(
            self._hadoop_path(self.location)
        ).toString()

    def child(self, name: str) -> Folder:
        """Return a subfolder, which need not exist yet."""
        return Folder(self.spark, self.path(name))

    def new_child(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder."""
        child = self.child(f"{prefix}-{uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path(child.location))
        return child

    def new_child_until_exit(self, prefix: str) -> Folder:
        """Create a temporary subfolder. Only that subfolder is deleted when Spark exits."""
        child = self.new_child(prefix)
        self._file_system.deleteOnExit(self._hadoop_path(child.location))
        return child

    @contextmanager
    def new_child_for_now(self, prefix: str) -> Iterator[Folder]:
        """Yield a new temporary subfolder. Only that subfolder is deleted on context exit."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            self._file_system.delete(self._hadoop_path(child.location), True)

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists in the folder."""
        return self._file_system.exists(self._hadoop_path(self.path(name)))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        entries = self._file_system.listStatus(self._hadoop_path(self.location))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the size of an entry in bytes, including all nested files."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.path(name))
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(
            self._file_system.open(self._hadoop_path(self.path(name)))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid4().hex}"
        with closing(
            self._file_system.create(self._hadoop_path(self.path(temp_name)))
        ) as stream:
            stream.write(text.encode())
        self.move(temp_name, self.path(name))

    def move(self, name: str, target: str) -> None:
        """Rename an entry to the path ``target``, which must not already exist."""
        destination = self._hadoop_path(target)
        if self._file_system.exists(destination):
            raise FileExistsError(target)
        if not self._file_system.rename(
            self._hadoop_path(self.path(name)), destination
        ):
            raise OSError(f"could not rename {self.path(name)} to {target}")

    @cached_property
    def _hadoop_path(self) -> JavaClass:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self) -> JavaObject:
        configuration = self.spark._jsc.hadoopConfiguration()
        return self._hadoop_path(self.location).getFileSystem(configuration)
