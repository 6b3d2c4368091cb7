"""Executor-side I/O for the mirror folder, which has one file per filing at ``YYYY/MM/<name>``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.sources.rowwise import expand_rows, get_task_count
from filingflow.storage.paths import SharedPath
from filingflow.storage.task_folder import TaskFolder

# The ``YYYY/MM/`` prefix plus the 255-byte file name limit of common file systems.
_MAX_PATH_LENGTH = 8 + 255


def is_safe_path(target_path: Column | str) -> Column:
    """Check that a path built from feed text names a single file directly inside a month folder."""
    matches_pattern = F.rlike(target_path, F.lit(r"\A\d+/\d\d/[^/\x00]+\z"))
    return matches_pattern & (F.octet_length(target_path) <= _MAX_PATH_LENGTH)


def write_mirror(
    archives_df: DataFrame, root: str, staging_path: SharedPath
) -> DataFrame:
    """Write each ``payload`` to ``target_path``, replacing it with ``size_bytes`` and ``sha256``.

    Files are written lazily, when the result is computed. Each is written to ``staging_path``, a
    folder on the same file system, and then renamed, so the mirror never exposes a partial file.
    Existing files are kept and their size and hash returned, so task retries are idempotent.
    """
    mirror_folder = TaskFolder(SharedPath(archives_df.sparkSession, root))
    staging_folder = TaskFolder(staging_path)

    def write_if_absent(target_path: str, payload: bytes) -> Iterator[tuple]:
        if mirror_folder.holds(target_path):
            payload = mirror_folder.read(target_path)
        else:
            mirror_folder.publish(target_path, payload, staging_folder)
        yield target_path, len(payload), hashlib.sha256(payload).hexdigest()

    return expand_rows(
        archives_df.filter(is_safe_path("target_path")),
        ["target_path", "payload"],
        write_if_absent,
        "target_path string, size_bytes bigint, sha256 string",
    )


def find_in_mirror(paths_df: DataFrame, root: str) -> DataFrame:
    """Return each ``target_path`` found in the mirror, with ``size_bytes`` and ``modified_at``.

    Paths are looked up individually, because listing a month folder cannot be split across tasks.
    """
    mirror_folder = TaskFolder(SharedPath(paths_df.sparkSession, root))
    schema = "target_path string, size_bytes bigint, modified_at timestamp"
    return expand_rows(
        _repartition_paths(paths_df), ["target_path"], mirror_folder.describe, schema
    )


def read_mirror(paths_df: DataFrame, root: str) -> DataFrame:
    """Read the mirrored file at each ``target_path`` (e.g. from a manifest) into ``payload``."""
    mirror_folder = TaskFolder(SharedPath(paths_df.sparkSession, root))
    return expand_rows(
        _repartition_paths(paths_df),
        ["target_path"],
        lambda target_path: [(target_path, mirror_folder.read(target_path))],
        "target_path string, payload binary",
    )


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    safe_paths_df = paths_df.select("target_path").filter(is_safe_path("target_path"))
    return safe_paths_df.repartition(
        get_task_count(paths_df.sparkSession), "target_path"
    ).distinct()
