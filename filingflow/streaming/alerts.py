"""Streaming alerts for filings that match a watchlist of companies and forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingflow.functions.dates import to_utc_date
from filingflow.functions.forms import requested_form
from filingflow.operators.filings import ARRIVAL_ORDER
from filingflow.operators.lookups import join_on_cik_and_form
from filingflow.storage.stored_table import StoredTable
from filingflow.streaming.running import start
from filingflow.streaming.sightings import deduplicate_stream

# Broadcast watchlists with up to this many entries (tens of megabytes).
BROADCAST_ENTRIES = 500_000

# Streaming joins don't handle skew automatically, so salt the join key for larger watchlists.
_NUM_SALTS = 32


def get_alert_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that ``stream_alerts`` appends to."""
    schema = (
        "cik string, watched_form string, filing_id string, listing_id bigint, form_type string, "
        "received_at timestamp, year int"
    )
    return StoredTable(spark, path, schema, ["year"])


def stream_alerts(
    listings: DataFrame,
    lookups: DataFrame,
    table: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per filing and watched ``(cik, form prefix)``, using the first listing."""
    watchlist = lookups.select(
        "cik", requested_form("form_type").alias("form_prefix")
    ).distinct()
    matches = _join_watchlist(listings, watchlist).withColumnRenamed(
        "form_prefix", "watched_form"
    )
    alerts = deduplicate_stream(
        matches, ["cik", "watched_form", "filing_id"], [*ARRIVAL_ORDER, "form_type"]
    ).withColumn("year", F.year(to_utc_date("received_at")))
    return start(alerts, table.append, checkpoint, every, "update")


def _join_watchlist(listings: DataFrame, watchlist: DataFrame) -> DataFrame:
    if watchlist.count() <= BROADCAST_ENTRIES:
        return join_on_cik_and_form(listings, F.broadcast(watchlist))
    return join_on_cik_and_form(
        listings.withColumn("salt", F.pmod("listing_id", _NUM_SALTS).cast("int")),
        watchlist.withColumn("salt", F.explode(F.lit(list(range(_NUM_SALTS))))),
        also_on=["salt"],
    )
