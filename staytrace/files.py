"""File operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, for Spark's readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme, so it resolves the same on every node."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def children(self) -> list[Location]:
        """Return this directory's entries sorted by name, or an empty list if it does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        # Concatenate the paths in the JVM, because one Py4J call per entry is slow for large directories.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [
            self / name
            for name in sorted(
                entry.rpartition("/")[2] for entry in listing.split("\0") if entry
            )
        ]

    def matching_files(self) -> dict[Location, int]:
        """Expand this path as a glob and return the matching files with their sizes in bytes."""
        fs, path = self._open()
        try:
            entries = fs.globStatus(path) or []
        except IllegalArgumentException as error:
            raise ValueError(
                f"cannot list {self.path}; Hadoop allows no colon in a file's name: {error}"
            ) from None
        return {
            Location(self.spark, e.getPath().toString()): e.getLen()
            for e in entries
            if e.isFile()
        }

    def make_folder(self) -> Location:
        """Create this directory and its parents if they do not exist, and return it."""
        fs, path = self._open()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create {self.path}")
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``. The target must not exist, but its parent directory must."""
        fs, path = self._open()
        destination = target._open()[1]
        if fs.exists(destination):
            raise FileExistsError(target.path)
        if not fs.rename(path, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        fs, path = temp_file._open()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def temporary_folder(self, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        fs, path = temp_dir._open()
        fs.deleteOnExit(path)
        return TemporaryFolder(self.spark, temp_dir.path)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _open(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Location):
    """A temporary directory owned by this application, and therefore the only kind it may delete."""

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)
