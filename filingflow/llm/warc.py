"""Read and write indexed web archives (WARC).

An archive consists of WARC files in ``<folder>/records`` and a Parquet table in ``<folder>/index``
with each record's file, offset, length, URL and digest. Readers select index rows with any filter
or join. Only the selected byte ranges are fetched, with nearby records coalesced into one request.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingflow.llm.columns import or_empty
from filingflow.llm.steps import stored_steps
from filingflow.llm.warc_records import (
    Record,
    decode_record,
    encode_record,
    payload_digest,
    split_members,
    target_uri,
)
from filingflow.operators.keyed import attach
from filingflow.sources.rowwise import expand_rows, get_task_count
from filingflow.storage.paths import ManagedFolder, SharedPath
from filingflow.storage.scratch import materialize
from filingflow.storage.task_folder import TaskFolder

_INDEX_SCHEMA = (
    "page_id bigint, url string, file string, offset bigint, length bigint, record_id string, "
    "record_type string, payload_digest string, refers_to_record string"
)
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, target_uri string, "
    "payload_digest string, refers_to_record string, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 64 << 20,
    gzip_level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page, with its UTF-8 ``html`` as the payload, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` (nulls last, ties broken by ``url``) gets a response record and the others get
    revisit records. Null HTML is treated as empty, a null URL is written as ``about:blank``, and
    other columns are ignored. Duplicate rows produce one record. Fails if the folder already
    contains an archive.

    Files roll over at about ``file_bytes`` and are published atomically. Each task sorts its pages
    and names its files by partition ID, so retries are idempotent.
    """
    spark = pages.sparkSession
    if any(
        SharedPath(spark, f"{folder}/{subdir}").exists()
        for subdir in ("records", "index")
    ):
        raise FileExistsError(f"{folder} already holds an archive")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = or_empty("html").cast("binary")
    content_hash = F.unhex(F.sha2(payload, 256)).alias("content")
    page = F.struct(F.col("page_id").cast("long").alias("page_id"), "url", content_hash)
    captures = pages.select(page.alias("page"), payload.alias("payload"))

    with stored_steps(spark, "warc") as store, ManagedFolder(
        spark, folder, "_drafts"
    ) as staging:
        dedup_candidates = captures.where(
            F.octet_length("payload") >= min_revisit_bytes
        )
        revisits = store(
            _find_revisits(store(dedup_candidates.select("page").distinct()))
        )
        records_dir = TaskFolder(SharedPath(spark, f"{folder}/records"))
        staging_dir = TaskFolder(staging)
        schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            members = (
                _build_gzip_member(*row, date, gzip_level) for row in _rows(batches)
            )
            for file_name, content, entries in _pack_files(members, file_bytes):
                records_dir.publish(file_name, content, staging_dir)
                yield pa.RecordBatch.from_pylist(entries, schema)

        sorted_captures = (
            captures.dropDuplicates(["page"])
            .join(revisits, "page", "left")
            .sortWithinPartitions("page")
            .select("page", "original", "payload")
        )
        return materialize(
            sorted_captures.mapInArrow(write_partition, _INDEX_SCHEMA),
            f"{folder}/index",
        )


def index_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an index of the crawler-generated ``*.warc.gz`` files in ``records``.

    Each file is streamed once, by one task. Records of all types are indexed, with a null
    ``page_id``. Fails if the folder already has an index or if a file is corrupt.
    """
    records_path = SharedPath(spark, f"{folder}/records")
    records_dir = TaskFolder(records_path)
    file_names = records_path.glob("*.warc.gz")

    def index_file(name: str) -> Iterator[tuple]:
        offset = 0
        for member in split_members(records_dir.stream(name)):
            record_id, record_type, url, digest, refers_to, _ = decode_record(member)
            yield None, url, name, offset, len(
                member
            ), record_id, record_type, digest, refers_to
            offset += len(member)

    files_df = spark.createDataFrame(
        pa.table({"name": pa.array(file_names, pa.string())})
    )
    partitioned_df = files_df.repartition(get_task_count(spark), "name")
    return materialize(
        expand_rows(partitioned_df, ["name"], index_file, _INDEX_SCHEMA),
        f"{folder}/index",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index, which has one row per record."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Fetch and validate the records for the given index rows. Responses include a ``payload``.

    Rows are sorted by file and offset. Records at most ``max_gap`` bytes apart are fetched in one
    request of up to ``max_read`` bytes. Duplicate index rows produce duplicate records. A corrupt
    record fails the job.
    """
    spark = index_df.sparkSession
    records_dir = TaskFolder(SharedPath(spark, f"{folder}/records"))
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, begin, end, entries in coalesce_ranges(
            _rows(batches), max_gap, max_read
        ):
            content = records_dir.read_range(file, begin, end - begin)
            records = [
                (
                    *page_fields,
                    *decode_record(content[offset - begin : offset - begin + length]),
                )
                for _, offset, length, *page_fields in entries
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(records, struct_type))

    return (
        index_df.select("file", "offset", "length", "page_id", "url")
        .repartition(get_task_count(spark), "file", F.floor(F.col("offset") / max_read))
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, _RECORDS_SCHEMA)
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the given index rows, resolving revisits.

    Each response is fetched only once, even if multiple rows refer to it.
    """
    response_id = F.coalesce("refers_to_record", "record_id").alias("record_id")
    requested_pages = index_df.select("page_id", "url", response_id)
    response_index = read_index(index_df.sparkSession, folder).join(
        requested_pages.select("record_id").distinct(), "record_id"
    )
    html = F.col("payload").cast("string").alias("html")
    responses = read_records(response_index, folder).select("record_id", html)
    return requested_pages.join(responses, "record_id").drop("record_id")


def coalesce_ranges(
    entries: Iterable[tuple], max_gap: int, max_read: int
) -> Iterator[tuple[str, int, int, list[tuple]]]:
    """Group sorted ``(file, offset, length, ...)`` into reads: ``(file, begin, end, entries)``."""
    current_file, begin, end, group = "", 0, 0, []
    for entry in entries:
        file, offset, length = entry[:3]
        if group and (
            file != current_file
            or offset - end > max_gap
            or offset + length - begin > max_read
        ):
            yield current_file, begin, end, group
            group = []
        if not group:
            current_file, begin = file, offset
        end = offset + length
        group.append(entry)
    if group:
        yield current_file, begin, end, group


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each ``page`` with a duplicate payload to the ``original`` page that stores it."""
    pages = pages.withColumn("content", F.col("page.content"))
    first_page = F.min(F.struct(F.isnull("page.page_id"), "page"))["page"]
    originals = pages.groupBy("content").agg(first_page.alias("original"))
    return (
        attach(pages, originals, ["content"]).where("page != original").drop("content")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _record_id(page: dict) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(page.values()))).urn}>"


def _build_gzip_member(
    page: dict, original: dict | None, payload: bytes, date: str, gzip_level: int
) -> tuple[bytes, dict]:
    """Return a page's compressed record and its index entry, without file, offset or length."""
    record = Record(
        _record_id(page),
        "revisit" if original else "response",
        target_uri(page["url"]),
        payload_digest(payload),
        _record_id(original) if original else None,
        None if original else payload,
    )
    entry = page | record._replace(payload=None)._asdict()
    return encode_record(record, len(payload), date, gzip_level), entry


def _pack_files(
    members: Iterator[tuple[bytes, dict]], file_bytes: int
) -> Iterator[tuple[str, bytearray, list[dict]]]:
    """Yield the name, content and index entries of each output file for the current task."""
    for file_number in itertools.count():
        name = f"part-{TaskContext.get().partitionId():05d}-{file_number:04d}.warc.gz"
        content, entries = bytearray(), []
        for member, entry in members:
            entries.append(
                entry | {"file": name, "offset": len(content), "length": len(member)}
            )
            content += member
            if len(content) >= file_bytes:
                break
        if not entries:
            return
        yield name, content, entries
