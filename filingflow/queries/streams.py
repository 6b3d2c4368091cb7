"""Queries that replay historical data through the streaming jobs and return the sink tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.operators.catalog import PER_FILING_KEY
from filingflow.operators.mirror import ENCLOSURE
from filingflow.plans.catalog import Catalog
from filingflow.plans.mirror import Mirror
from filingflow.queries.inputs import Inputs
from filingflow.storage.scratch import create_scratch_folder
from filingflow.streaming import alerts, arrivals, counters, ingest
from filingflow.streaming.replay import replay


def stream_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Populate a mirror from the stream of feed documents and return its manifest."""
    mirror = Mirror(spark, create_scratch_folder(spark, "mirror"))
    downloads = Inputs(spark, folder).downloads()
    job = partial(
        ingest.stream_new_filings, downloads_for=lambda items: downloads, mirror=mirror
    )
    replay(spark, folder, ["feeds"], job)
    checksum = F.when(F.col("route") == ENCLOSURE, F.col("sha256")).alias("sha256")
    return mirror.manifest.read().select("target_path", "feed_id", "route", checksum)


def stream_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the listings stream into a catalog, keeping same-day filings as separate rows."""
    catalog = Catalog(spark, create_scratch_folder(spark, "catalog"), PER_FILING_KEY)
    replay(spark, folder, ["listings"], partial(ingest.stream_catalog, catalog=catalog))
    return catalog.read()


def stream_fact_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract company-specific facts from the archives stream and append them exactly once."""
    table = ingest.CustomFactTable(spark, create_scratch_folder(spark, "custom-facts"))
    replay(spark, folder, ["archives"], partial(ingest.stream_facts, table=table))
    return table.facts.read().drop("landed_year")


def stream_daily_filing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return running counts of listings, filings and late listings by publication date and form."""
    table = counters.filing_count_table(
        spark, create_scratch_folder(spark, "filing-counts")
    )
    replay(
        spark, folder, ["listings"], partial(counters.stream_filing_counts, table=table)
    )
    return table.read().drop("year")


def stream_download_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return running counts of requests and failures by day and host."""
    table = counters.download_health_table(
        spark, create_scratch_folder(spark, "download-health")
    )
    replay(
        spark,
        folder,
        ["request_log"],
        partial(counters.stream_download_health, table=table),
    )
    return table.read().drop("year")


def stream_watchlist_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert for each filing that matches a watched company and form type."""
    table = alerts.get_alert_table(spark, create_scratch_folder(spark, "alerts"))
    lookups = Inputs(spark, folder).table("lookups")
    replay(
        spark,
        folder,
        ["listings"],
        partial(alerts.stream_alerts, lookups=lookups, table=table),
    )
    return table.read().drop("year")


def stream_document_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each annual report's document arrived within a day of its listing."""
    table = arrivals.get_arrival_table(spark, create_scratch_folder(spark, "arrivals"))
    source_tables = ["listings", "filing_docs"]
    replay(spark, folder, source_tables, partial(arrivals.stream_arrivals, table=table))
    arrivals.reconcile_arrivals(*map(Inputs(spark, folder).table, source_tables), table)
    return table.read().drop("year")
