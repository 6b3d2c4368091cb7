"""Streaming listing and download metrics that stay exact with late or duplicate rows.

Exact counts rule out a watermark, so every ID is kept in state. Each micro-batch merges its
increments into a stored table exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingflow.functions.dates import (
    parse_publication_date,
    parse_publication_timestamp,
    to_utc_date,
)
from filingflow.functions.urls import host_name
from filingflow.operators.downloads import classify_request
from filingflow.storage.scratch import cached
from filingflow.storage.stored_table import StoredTable
from filingflow.streaming.running import start
from filingflow.streaming.sightings import deduplicate_stream

# A listing counts as late if it is received more than this interval after publication.
WATERMARK_DELAY = "INTERVAL 24 HOURS"

FAILURE_CLASSES = {
    "timeouts": "timeout",
    "url_errors": "url_error",
    "http_errors": "http_error",
}


def filing_count_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that ``stream_filing_counts`` maintains."""
    schema = (
        "published date, form_type string, listing_count bigint, filings bigint, "
        "late_listings bigint, year int"
    )
    return StoredTable(spark, path, schema, ["year"])


def download_health_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that ``stream_download_health`` maintains."""
    schema = (
        "request_day date, host_name string, requests bigint, timeouts bigint, url_errors bigint, "
        "http_errors bigint, failure_rate double, max_elapsed_ms int, year int"
    )
    return StoredTable(spark, path, schema, ["year"])


def stream_filing_counts(
    listings: DataFrame, table: StoredTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Count listings, distinct filings and late listings by publication date and form type."""
    group_cols = ["published", "form_type"]
    is_late = F.col("received_at") > parse_publication_timestamp("pub_date") + F.expr(
        WATERMARK_DELAY
    )
    valid_listings = listings.withColumn(
        "published", parse_publication_date("pub_date")
    ).dropna(subset=group_cols)
    listing_increments = valid_listings.select(
        *group_cols,
        F.lit(1).alias("listing_count"),
        F.lit(0).alias("filings"),
        is_late.cast("int").alias("late_listings"),
    )
    filing_increments = deduplicate_stream(
        valid_listings, [*group_cols, "filing_id"]
    ).select(*group_cols, F.lit(1).alias("filings"))

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols, "year").agg(
            *_sum_columns("listing_count", "filings", "late_listings")
        )

    increments = listing_increments.unionByName(
        filing_increments, allowMissingColumns=True
    )
    return _start_counter_stream(
        increments, "published", aggregate_metrics, table, checkpoint, every
    )


def stream_download_health(
    requests: DataFrame, table: StoredTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Count deduplicated requests and each failure class by UTC date and host."""
    classified_requests = requests.select(
        "request_id",
        to_utc_date("requested_at").alias("request_day"),
        host_name("url").alias("host_name"),
        classify_request().alias("status"),
        F.col("elapsed_ms").alias("max_elapsed_ms"),
    )
    failure_flags = {
        name: (F.col("status") == status).cast("int")
        for name, status in FAILURE_CLASSES.items()
    }

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("request_day", "host_name", "year")
            .agg(
                *_sum_columns("requests", *failure_flags),
                F.max("max_elapsed_ms").alias("max_elapsed_ms"),
            )
            .withColumn(
                "failure_rate", sum(map(F.col, failure_flags)) / F.col("requests")
            )
        )

    new_requests = deduplicate_stream(classified_requests, classified_requests.columns)
    increments = new_requests.withColumns({"requests": F.lit(1), **failure_flags})
    return _start_counter_stream(
        increments, "request_day", aggregate_metrics, table, checkpoint, every
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _start_counter_stream(
    increments: DataFrame,
    date_col: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, token: str) -> None:
        with cached(aggregate_fn(batch_df)) as totals:
            table.merge(totals, aggregate_fn, token)

    return start(
        increments.withColumn("year", F.year(date_col)),
        write_batch,
        checkpoint,
        every,
        "update",
    )
