"""Direct file I/O from tasks, for formats that have no Spark data source."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import cached_property

from pyarrow import fs

from filingflow.storage.paths import SharedPath


class TaskFolder:
    """Gives Python tasks access to a shared directory on a mount, HDFS or an object store."""

    def __init__(self, path: SharedPath) -> None:
        self._uri = re.sub(r"^s3[an]:", "s3:", path.uri)

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._uri)

    def holds(self, name: str) -> bool:
        """Return whether the named file exists."""
        filesystem, base_path = self._location
        return filesystem.get_file_info(f"{base_path}/{name}").is_file

    def read(self, name: str) -> bytes:
        """Read the entire file."""
        filesystem, base_path = self._location
        with filesystem.open_input_file(f"{base_path}/{name}") as stream:
            return stream.read()

    def stream(self, name: str) -> Iterator[bytes]:
        """Yield the file's contents in 8 MiB chunks."""
        filesystem, base_path = self._location
        with filesystem.open_input_file(f"{base_path}/{name}") as stream:
            while chunk := stream.read(8 << 20):
                yield chunk

    def read_range(self, name: str, offset: int, length: int) -> bytes:
        """Read a byte range in a single request."""
        filesystem, base_path = self._location
        with filesystem.open_input_file(f"{base_path}/{name}") as stream:
            return stream.read_at(length, offset)

    def publish(self, name: str, payload: bytes, staging_dir: TaskFolder) -> None:
        """Write to ``staging_dir``, which must be on the same filesystem, then rename into place."""
        filesystem, base_path = self._location
        staging_path = f"{staging_dir._location[1]}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staging_path) as stream:
            stream.write(payload)
        filesystem.create_dir(posixpath.dirname(f"{base_path}/{name}"))
        filesystem.move(staging_path, f"{base_path}/{name}")

    def describe(self, name: str) -> Iterator[tuple]:
        """Yield the file's name, size and modification time, or nothing if it doesn't exist."""
        filesystem, base_path = self._location
        info = filesystem.get_file_info(f"{base_path}/{name}")
        if info.is_file:
            yield name, info.size, info.mtime
