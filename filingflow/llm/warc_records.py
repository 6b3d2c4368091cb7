"""Encode and decode WARC 1.1 records (ISO 28500), one gzip member each to allow random access."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_DECOMPRESS_CHUNK_BYTES = 16 << 10
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A WARC record. Only responses have a payload; a revisit refers to the matching response."""

    record_id: str
    record_type: str
    target_uri: str | None
    payload_digest: str | None
    refers_to_record: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Return a header-safe URL by percent-encoding spaces and control characters."""
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or "about:blank")


def encode_record(
    record: Record, payload_size: int, date: str, gzip_level: int
) -> bytes:
    """Serialize and gzip a record. Revisits keep the HTTP headers, including the payload size."""
    block = (
        _HTTP_HEAD.format(payload_size).encode() + _BLANK_LINE + (record.payload or b"")
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": record.target_uri,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.refers_to_record:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": record.refers_to_record,
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, gzip_level, mtime=0
    )


def decode_record(member: bytes) -> Record:
    """Parse a compressed record. Raises ``ValueError`` if a response fails its SHA-1 check."""
    header, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (f.partition(":") for f in lines)
    }
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = expected_digest if algorithm == "sha1" else None
    payload = None
    if fields["warc-type"] == "response":
        payload = body[: int(fields["content-length"])].partition(_BLANK_LINE)[2]
        digest = payload_digest(payload)
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
    return Record(
        fields["warc-record-id"],
        fields["warc-type"],
        fields.get("warc-target-uri"),
        digest,
        fields.get("warc-refers-to"),
        payload,
    )


def split_members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Split a chunked stream into gzip members. Raises ``EOFError`` if the last is truncated."""
    decompressor = zlib.decompressobj(_GZIP)
    member = bytearray()
    for chunk in chunks:
        for start in range(0, len(chunk), _DECOMPRESS_CHUNK_BYTES):
            data = chunk[start : start + _DECOMPRESS_CHUNK_BYTES]
            while data:
                decompressor.decompress(data)
                member += data[: len(data) - len(decompressor.unused_data)]
                data = decompressor.unused_data
                if decompressor.eof:
                    yield bytes(member)
                    decompressor = zlib.decompressobj(_GZIP)
                    member = bytearray()
    if member:
        raise EOFError("the file ends inside a record")
