"""WARC round-trip tests. All pages are synthetic, including the malicious ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import shutil
from random import Random

import pytest
from pyspark.errors import PythonException

from filingflow.llm import queries
from filingflow.llm.warc import (
    coalesce_ranges,
    index_warc,
    read_index,
    read_pages,
    read_records,
    write_warc,
)
from tests.builders import make_df
from tests.comparing import sort_rows, rows
from tests.llm.corpus import PAGES_SCHEMA, prose, with_conflicting_columns

RECORDS = [
    (9, "http://a.example/9", "<p>é😀"),
    (3, "http://a.example/3", "<p>é😀"),
    (3, "http://a.example/3", "<p>é😀"),
    (None, "http://a.example/none", "<p>é😀"),
    (4, None, None),
    (5, "http://a.example/\r\nWARC-Type: revisit", ""),
    (6, "http://a.example/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (7, "http://a.example/7", "long " * 2_000_000),
    *((n, f"http://a.example/{n}", prose(Random(n), 200)) for n in range(10, 60)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("a crawl")
    write_warc(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, RECORDS)),
        str(warc_dir),
        file_bytes=10_000,
    )
    return warc_dir


def test_round_trip_preserves_all_pages(spark, archive):
    expected = {(page_id, url, html or "") for page_id, url, html in RECORDS}
    assert rows(read_pages(read_index(spark, str(archive)), str(archive))) == sort_rows(
        expected
    )


def test_selected_revisit_resolves_to_original_response(spark, archive):
    selected_df = read_index(spark, str(archive)).filter("page_id IN (9, 20)")
    assert rows(read_records(selected_df, str(archive)), "page_id", "record_type") == [
        (9, "revisit"),
        (20, "response"),
    ]
    assert rows(read_pages(selected_df, str(archive)))[0] == RECORDS[0]


def test_index_covers_files_with_contiguous_gzip_members(spark, archive):
    ends = {}
    for name, offset, length, digest in rows(
        read_index(spark, str(archive)), "file", "offset", "length", "payload_digest"
    ):
        assert offset == ends.get(name, 0)
        ends[name] = offset + length
        record = gzip.decompress(
            (archive / "records" / name).read_bytes()[offset : ends[name]]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.count(b"\nWARC-Type") == 1
        assert (
            f"sha1:{digest}".encode() in header
            and b"Length: %d" % (len(block) - 4) in header
        )
    assert len(ends) > 3
    assert ends == {
        path.name: path.stat().st_size for path in (archive / "records").iterdir()
    }


def test_rebuilt_index_matches_original(spark, archive, tmp_path):
    shutil.copytree(archive / "records", tmp_path / "records")
    warcinfo = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <x>\r\nContent-Length: 0"
    )
    (tmp_path / "records/crawler.warc.gz").write_bytes(
        gzip.compress(warcinfo + b"\r\n" * 4)
    )
    rebuilt = rows(index_warc(spark, str(tmp_path)).drop("page_id", "url"))
    assert rebuilt[0][3:] == ("<x>", "warcinfo", None, None)
    assert rebuilt[1:] == rows(read_index(spark, str(archive)).drop("page_id", "url"))


def test_coalesces_nearby_byte_ranges():
    entries = [("a", 0, 10), ("a", 0, 10), ("a", 15, 10), ("a", 25, 20)]
    entries += [("a", 99, 50), ("b", 150, 1)]
    reads = [
        (*read[:3], len(read[3]))
        for read in coalesce_ranges(entries, max_gap=5, max_read=40)
    ]
    assert reads == [
        ("a", 0, 25, 3),
        ("a", 25, 45, 1),
        ("a", 99, 149, 1),
        ("b", 150, 151, 1),
    ]


def test_revisit_threshold_overwrite_guard_and_corruption_detection(spark, tmp_path):
    pages_df = make_df(spark, PAGES_SCHEMA, RECORDS[:6])
    index_df = write_warc(pages_df, str(tmp_path), min_revisit_bytes=1)
    assert rows(index_df.filter("record_type = 'response'"), "page_id") == [
        (3,),
        (4,),
        (5,),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))
    warc_file = next((tmp_path / "records").iterdir())
    warc_file.write_bytes(warc_file.read_bytes()[:-6] + bytes(6))
    with pytest.raises(PythonException):
        read_records(index_df, str(tmp_path)).collect()


def test_summary_maps_revisits_to_original_responses(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, RECORDS).write.parquet(str(tmp_path / "pages.parquet"))
    expected = set()
    for page_id, _, html in RECORDS:
        payload = (html or "").encode()
        original_id = {9: 3, None: 3, 5: 4}.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.add((page_id, len(payload), digest, record_type, original_id))
    assert rows(queries.archived_pages(spark, str(tmp_path))) == sort_rows(expected)
