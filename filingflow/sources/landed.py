"""Look up payloads by URL in a landing table that may hold years of unrelated payloads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.sources.rowwise import get_parsing_task_count, get_task_count

# Requested rows up to this total size are broadcast, so the join does not shuffle payloads.
BROADCAST_BYTES = 64 << 20

# Number of URL hash buckets. Above the broadcast threshold, only the bucket IDs are broadcast.
_HASH_SLOTS = 1 << 23

# A URL requested by more rows than this is a skewed key that would overload the task scanning it.
_SKEW_THRESHOLD = 64


def with_payloads(requested_df: DataFrame, landed: DataFrame) -> DataFrame:
    """Inner join ``requested_df`` to ``landed`` on ``url`` to add the ``payload`` column.

    Payloads are read only from files that contain a requested URL, and not at all if
    ``requested_df`` is empty. It is evaluated up to three times, so cache or materialize it first.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*requested_df.columns)))
    url_stats_df = requested_df.groupBy("url").agg(
        F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    max_rows_per_url, total_bytes = url_stats_df.agg(
        F.max("rows"), F.sum("bytes")
    ).first()
    if not max_rows_per_url:
        return requested_df.limit(0).withColumn("payload", F.lit(None).cast("binary"))

    payloads_df = _prune_files(requested_df, landed).select("url", "payload")
    if total_bytes > BROADCAST_BYTES:
        bucket = F.pmod(F.xxhash64("url"), F.lit(_HASH_SLOTS))
        buckets_df = F.broadcast(requested_df.select(bucket.alias("slot")).distinct())
        return payloads_df.join(buckets_df, bucket == F.col("slot"), "left_semi").join(
            requested_df, "url"
        )
    matched_df = payloads_df.join(F.broadcast(requested_df), "url")
    task_count = (
        get_task_count(landed.sparkSession)
        if max_rows_per_url > _SKEW_THRESHOLD
        else get_parsing_task_count(landed)
    )
    return (
        matched_df.repartition(task_count, *requested_df.columns)
        if task_count
        else matched_df
    )


def _prune_files(requested_df: DataFrame, landed: DataFrame) -> DataFrame:
    """Filter ``landed`` to the files that contain a requested URL, found by scanning only ``url``."""
    file_count = len(landed.inputFiles())
    if file_count < 2:
        return landed
    try:
        file_path = landed.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        # File metadata is no longer available after a join or union.
        return landed
    url_files_df = landed.select("url", file_path.alias("file")).join(
        requested_df.select("url").distinct(), "url"
    )
    matched_files = [
        row.file for row in url_files_df.select("file").distinct().collect()
    ]
    return (
        landed
        if len(matched_files) == file_count
        else landed.filter(file_path.isin(matched_files))
    )
