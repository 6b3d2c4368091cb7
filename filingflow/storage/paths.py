"""Folder listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a file system shared by the whole cluster, resolved the same way as in Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The absolute, percent-encoded URI, including the scheme."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this folder."""
        prefix = f"{self}/"
        matches = self._files.globStatus((self / pattern)._path) or ()
        return sorted(
            match.getPath().toString().removeprefix(prefix) for match in matches
        )

    def make_folder(self) -> None:
        """Create this folder and any missing parents."""
        self._files.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``. Fails if ``target`` exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if it exists."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path._path, False)) as stream:
            stream.write(text.encode())
        temp_path.move_to(self)


class ManagedFolder(SharedPath):
    """A new folder with a random name. This is the only kind of path the library ever deletes.

    It is deleted when its ``with`` block exits or, unless ``lasting`` is set, on application exit.
    """

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, lasting: bool = False
    ) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        if not lasting:
            self._files.deleteOnExit(self._path)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
        self._files.cancelDeleteOnExit(self._path)

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete this folder, or only the given subfolder."""
        self._files.delete((self / subfolder)._path, True)
