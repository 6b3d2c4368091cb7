"""Read and build filing ZIP archives in a ``payload`` column. Other columns pass through."""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.sources.rowwise import expand_rows

# Case-sensitive suffixes of schema and linkbase files, which contain no facts.
SIDE_FILE_SUFFIXES = ("xsd", "_cal.xml", "_def.xml", "_lab.xml", "_pre.xml")

# Exceptions that ``zipfile`` raises for corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


class Instance(NamedTuple):
    """The archive member selected as the XBRL instance, or the reason none was selected."""

    reason: str | None = None
    candidates: int | None = None
    member_name: str | None = None
    member_pos: int | None = None
    size_bytes: int | None = None
    content: bytes | None = None


def list_archive_members(archives: DataFrame, with_content: bool = False) -> DataFrame:
    """Return one row per archive member, in ZIP directory order, with size and checksum.

    An archive that cannot be fully extracted, or has no members, produces a single row with
    ``member_pos`` -1 and ``reason`` set to ``bad_zip`` or ``empty_zip``. Members are hashed
    incrementally, and ``content`` is null unless ``with_content`` is true.
    """
    return expand_rows(
        archives,
        ["payload"],
        partial(_read_members, with_content=with_content),
        "member_pos int, member_name string, size_bytes bigint, sha256 string, content binary, "
        "reason string",
    )


def select_instance(
    archives: DataFrame,
    side_files: Sequence[str] = SIDE_FILE_SUFFIXES,
    with_content: bool = False,
) -> DataFrame:
    """Return one row per archive describing its first member that is not a schema or linkbase.

    The member is selected regardless of content; extend ``side_files`` to skip other suffixes.
    If no member is selected, ``reason`` is ``bad_zip`` or ``no_instance``.
    """
    return expand_rows(
        archives,
        ["payload"],
        lambda payload: [read_instance(payload, side_files, with_content)],
        "reason string, candidates int, member_name string, member_pos int, size_bytes bigint, "
        "content binary",
    )


def pack_archives(files: DataFrame) -> DataFrame:
    """Pack rows of ``member_pos``, ``member_name`` and ``payload`` into deflated ZIPs.

    Rows are grouped by all other columns to produce one archive per filing. A row with a null
    ``member_pos`` adds no member. The output bytes are deterministic.
    """
    member_cols = ["member_pos", "member_name", "payload"]
    member_struct = F.when(F.col("member_pos").isNotNull(), F.struct(*member_cols))
    filings = files.groupBy(
        *(name for name in files.columns if name not in member_cols)
    ).agg(F.sort_array(F.collect_list(member_struct)).alias("members"))
    return expand_rows(filings, ["members"], _build_zip, "payload binary")


def read_instance(
    payload: bytes,
    side_files: Sequence[str] = SIDE_FILE_SUFFIXES,
    with_content: bool = True,
) -> Instance:
    """Select and extract an archive's XBRL instance without decompressing other members."""
    try:
        with ZipFile(io.BytesIO(payload)) as archive:
            candidates = find_instance_candidates(archive, side_files)
            if not candidates:
                return Instance("no_instance", candidates=0)
            position, member = candidates[0]
            content = archive.read(member) if with_content else None
            size = (
                len(content)
                if with_content
                else sum(map(len, inflate(archive, member)))
            )
    except ZIP_ERRORS:
        return Instance("bad_zip")
    return Instance(
        None, len(candidates), member.orig_filename, position, size, content
    )


def find_instance_candidates(
    archive: ZipFile, side_files: Sequence[str]
) -> list[tuple[int, ZipInfo]]:
    """Return ``(position, member)`` for each member that is not a schema or linkbase."""
    return [
        (position, member)
        for position, member in enumerate(archive.infolist())
        if not member.orig_filename.endswith(tuple(side_files))
    ]


def inflate(archive: ZipFile, member: ZipInfo) -> Iterator[bytes]:
    """Decompress a member in 1 MiB chunks. A checksum mismatch raises on the last chunk."""
    with archive.open(member) as stream:
        while chunk := stream.read(1 << 20):
            yield chunk


def read_member(payload: bytes, suffix: str) -> bytes | None:
    """Extract the first member ending in ``suffix``; return ``None`` if missing or unreadable."""
    try:
        with ZipFile(io.BytesIO(payload)) as archive:
            matches = (
                m for m in archive.infolist() if m.orig_filename.endswith(suffix)
            )
            return next(map(archive.read, matches), None)
    except ZIP_ERRORS:
        return None


def _read_members(payload: bytes, with_content: bool) -> list[tuple]:
    rows = []
    try:
        with ZipFile(io.BytesIO(payload)) as archive:
            for position, member in enumerate(archive.infolist()):
                digest, size, chunks = hashlib.sha256(), 0, []
                for chunk in inflate(archive, member):
                    digest.update(chunk)
                    size += len(chunk)
                    if with_content:
                        chunks.append(chunk)
                content = b"".join(chunks) if with_content else None
                name = member.orig_filename
                rows.append((position, name, size, digest.hexdigest(), content, None))
    except ZIP_ERRORS:
        return [(-1, None, None, None, None, "bad_zip")]
    return rows or [(-1, None, None, None, None, "empty_zip")]


def _build_zip(members: list[dict]) -> Iterator[tuple[bytes]]:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for member in members:
            archive.writestr(
                ZipInfo(member["member_name"]), member["payload"], ZIP_DEFLATED
            )
    yield (buffer.getvalue(),)
