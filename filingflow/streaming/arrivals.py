"""Track whether each annual report's document was fetched within 24 hours of its listing."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingflow.functions.dates import to_utc_date
from filingflow.functions.forms import is_annual
from filingflow.operators.keyed import latest_per_key
from filingflow.storage.scratch import cached
from filingflow.storage.stored_table import StoredTable
from filingflow.streaming.running import start

# A document counts as arrived if it is fetched within this interval before or after its listing.
GRACE_PERIOD = "INTERVAL 24 HOURS"

DEFAULT_WATERMARK_DELAY = "1 hour"

# Streaming joins don't handle skew automatically, so salt each filing's listings across tasks.
_NUM_SALTS = 8


def get_arrival_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that ``stream_arrivals`` appends to and ``reconcile_arrivals`` corrects."""
    schema = (
        "listing_id bigint, filing_id string, arrived boolean, url string, wait_seconds bigint, "
        "year int"
    )
    return StoredTable(spark, path, schema, ["year"])


def match_arrivals(listings: DataFrame, documents: DataFrame) -> DataFrame:
    """Left-join annual report listings to documents. Inputs must be both batch or both streaming."""
    annual_listings = listings.filter(is_annual("form_type")).select(
        "listing_id",
        "filing_id",
        "received_at",
        F.pmod("listing_id", _NUM_SALTS).alias("salt"),
    )
    fetched_docs = documents.filter(F.col("html").isNotNull()).select(
        F.col("filing_id").alias("document_id"),
        "url",
        "fetched_at",
        F.explode(F.lit(list(range(_NUM_SALTS)))).alias("document_salt"),
    )
    received_at = F.col("received_at")
    grace_period = F.expr(GRACE_PERIOD)
    in_window = F.col("fetched_at").between(
        received_at - grace_period, received_at + grace_period
    )
    same_filing = F.col("filing_id") == F.col("document_id")
    same_salt = F.col("salt") == F.col("document_salt")
    return annual_listings.join(
        fetched_docs, same_filing & same_salt & in_window, "left"
    ).select(
        "listing_id",
        "filing_id",
        F.isnotnull("document_id").alias("arrived"),
        "url",
        (F.unix_seconds("fetched_at") - F.unix_seconds(received_at)).alias(
            "wait_seconds"
        ),
        F.year(to_utc_date(received_at)).alias("year"),
    )


def stream_arrivals(
    listings: DataFrame,
    documents: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: str | None = None,
    disorder: str = DEFAULT_WATERMARK_DELAY,
    landed: Callable[[], Sequence[DataFrame]] | None = None,
    reconcile_seconds: float = 3600,
) -> StreamingQuery:
    """Append each listing's arrival status once its document matches or the join window expires.

    The join state holds only pending rows and never document text. ``disorder`` is the watermark
    delay: later rows miss matches already evicted from state, which ``reconcile_arrivals`` fixes.
    If ``landed`` is given (a function that batch-reads both inputs), reconciliation runs after a
    micro-batch, at most once every ``reconcile_seconds``.
    """
    arrivals = match_arrivals(
        listings.withWatermark("received_at", disorder),
        documents.withWatermark("fetched_at", disorder),
    )
    query, next_reconcile_at = None, time.monotonic() + reconcile_seconds

    def write_batch(batch_df: DataFrame, token: str) -> None:
        nonlocal next_reconcile_at
        table.append(batch_df, token)
        if landed and query and time.monotonic() >= next_reconcile_at:
            reconcile_arrivals(*landed(), table, final_watermark(query))
            next_reconcile_at = time.monotonic() + reconcile_seconds

    query = start(arrivals, write_batch, checkpoint, every)
    return query


def reconcile_arrivals(
    listings: DataFrame,
    documents: DataFrame,
    table: StoredTable,
    watermark: datetime | None = None,
) -> None:
    """Upsert the correct status for listings the stream dropped or wrongly marked as not arrived.

    The inputs are the landed tables, and the stream must not be writing concurrently. If it will
    continue, pass its ``watermark`` to skip the listings still in its state. Once both streams have
    ended permanently, omit ``watermark`` to reconcile those listings too.
    """
    if watermark is not None:
        listings = listings.filter(
            F.col("received_at") + F.expr(GRACE_PERIOD) < F.lit(watermark)
        )
    arrivals = match_arrivals(listings, documents)
    with cached(
        arrivals.join(table.read(), ["listing_id", "arrived"], "left_anti")
    ) as corrections:
        table.merge(
            corrections, lambda df: latest_per_key(df, ["listing_id"], ["arrived"])
        )


def final_watermark(query: StreamingQuery) -> datetime:
    """Return the watermark of the query's last completed batch, or the epoch if there is none."""
    event_times = query.lastProgress.eventTime if query.lastProgress else {}
    return datetime.fromisoformat(event_times.get("watermark", "1970-01-01T00:00:00Z"))
