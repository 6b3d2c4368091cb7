"""CLI subcommand handlers. Each takes a SparkSession and the parsed options."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.operators import lookups
from filingflow.operators.catalog import PER_FILING_KEY
from filingflow.operators.documents import html_documents
from filingflow.operators.facts import get_indexed_urls
from filingflow.operators.index import build_filing_index, extract_index_fields
from filingflow.operators.mirror import Downloads, build_archive_targets, route_items
from filingflow.plans import download
from filingflow.plans.archive_store import ArchiveStore
from filingflow.plans.catalog import Catalog, rebuild_catalog, upsert_catalog
from filingflow.plans.export import export_facts, export_index
from filingflow.plans.fact_store import FactStore
from filingflow.plans.mirror import Mirror, mirror_from_host, mirror_months
from filingflow.plans.row_tables import build_row_tables
from filingflow.queries import named_queries
from filingflow.queries.inputs import Inputs
from filingflow.sources.feed_files import read_feed_files
from filingflow.sources.feeds import parse_feed_items
from filingflow.sources.fetch import FetchPolicy
from filingflow.sources.tables import SCHEMAS, table_path
from filingflow.storage.mirror_folder import find_in_mirror
from filingflow.storage.scratch import materialize
from filingflow.streaming import alerts, arrivals, counters, ingest
from filingflow.streaming.running import read_landed, read_stream

STREAMING_JOBS = (
    "mirror",
    "catalog",
    "facts",
    "counts",
    "health",
    "alerts",
    "arrivals",
)

_STREAMING_TABLES = ("listings", "filing_docs")


def index(spark: SparkSession, options: Namespace) -> None:
    """Export the filing index for the selected months as CSV."""
    export_index(_download_feeds(spark, options), options.months, options.output)


def facts(spark: SparkSession, options: Namespace) -> None:
    """Export the index and all company-specific facts for the selected months as CSV."""
    feeds = _download_feeds(spark, options)
    urls = get_indexed_urls(
        build_filing_index(extract_index_fields(parse_feed_items(feeds)))
    )
    archives = _load_downloads(spark, options, urls).archives
    export_facts(feeds, archives, options.months, options.output, options.forgiving)


def mirror(spark: SparkSession, options: Namespace) -> None:
    """Add missing archives for the selected months to the mirror."""
    feeds = _download_feeds(spark, options)
    target = Mirror(spark, options.output)
    months = options.months
    existing_files = None
    if options.adopt:
        paths = build_archive_targets(route_items(parse_feed_items(feeds)))
        existing_files = materialize(find_in_mirror(paths, target.folder))
    if options.tables:
        mirror_months(
            feeds,
            Inputs(spark, options.tables).downloads(),
            target,
            months,
            existing_files,
        )
    else:
        mirror_from_host(
            feeds,
            options.download_to,
            target,
            months,
            _build_fetch_policy(options),
            existing_files,
        )


def rows(spark: SparkSession, options: Namespace) -> None:
    """Build the analysis input tables from the feeds and archives for the selected months."""
    feeds = _download_feeds(spark, options)
    urls = download.mirror_urls(parse_feed_items(feeds))
    build_row_tables(feeds, _load_downloads(spark, options, urls), options.output)


def store(spark: SparkSession, options: Namespace) -> None:
    """Load all facts for the selected months into the fact store, skipping up-to-date months."""
    inputs = Inputs(spark, options.tables)
    target = FactStore(spark, options.output)
    target.load(
        materialize(extract_index_fields(inputs.items())),
        inputs.table("archives"),
        options.months,
        options.reload,
        options.months_per_step,
        options.forgiving,
    )
    if options.forgiving:
        target.repair(inputs.table("archives"))


def shelve(spark: SparkSession, options: Namespace) -> None:
    """Load the landed archives into a table partitioned by feed month."""
    inputs = Inputs(spark, options.tables)
    ArchiveStore(spark, options.output).load(inputs.items(), inputs.table("archives"))


def catalog(spark: SparkSession, options: Namespace) -> None:
    """Upsert listings into the catalog, or rebuild it from the raw feeds."""
    inputs = Inputs(spark, options.tables)
    target = Catalog(spark, options.output)
    if options.rebuild:
        rebuild_catalog(inputs.items(), target)
        return
    listings = inputs.table("listings")
    if options.from_batch is not None:
        listings = listings.filter(F.col("batch_seq") >= options.from_batch)
    upsert_catalog(listings, target)


def search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Find companies whose name contains all the search terms."""
    request_df = _create_request_df(
        spark, "searches", search_id=1, search_text=options.name
    )
    matches_df = lookups.search_companies(
        Inputs(spark, options.tables).table("company_names"), request_df
    )
    return matches_df.select("company_name", "cik").orderBy("company_name", "cik")


def browse(spark: SparkSession, options: Namespace) -> DataFrame:
    """List a company's latest filings for a form type."""
    request_df = _create_request_df(
        spark,
        "lookups",
        lookup_id=1,
        cik=options.cik,
        form_type=options.form,
        date_to=options.up_to,
        owner_mode=options.owner,
        max_count=options.count,
    )
    matches_df = lookups.browse_filings(
        Inputs(spark, options.tables).filings(), request_df
    )
    return matches_df.drop("lookup_id").orderBy("place")


def documents(spark: SparkSession, options: Namespace) -> DataFrame:
    """Parse the documents in a company's latest filings for a form type."""
    inputs = Inputs(spark, options.tables)
    request_df = _create_request_df(
        spark, "lookups", cik=options.cik, form_type=options.form
    )
    filings = lookups.get_company_filings(inputs.filings(), request_df)
    latest_docs = lookups.get_latest_documents(
        filings, inputs.table("filing_docs"), options.count
    )
    return html_documents(latest_docs).orderBy("place")


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query by name."""
    return named_queries()[options.name](spark, options.tables)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that have landed in the input tables since its last run."""
    inputs = Inputs(spark, options.tables)
    output = options.output

    def read_source_stream(name: str) -> DataFrame:
        return read_stream(
            spark, table_path(options.tables, name), name, options.batch_bytes
        )

    def read_landed_tables() -> list[DataFrame]:
        return [
            read_landed(spark, table_path(options.tables, name), name)
            for name in _STREAMING_TABLES
        ]

    match options.job:
        case "mirror":
            job = partial(
                ingest.stream_new_filings,
                read_source_stream("feeds"),
                lambda _: inputs.downloads(),
            )
            target = Mirror(spark, output)
        case "catalog":
            job = partial(ingest.stream_catalog, read_source_stream("listings"))
            target = Catalog(spark, output, PER_FILING_KEY)
        case "facts":
            job = partial(ingest.stream_facts, read_source_stream("archives"))
            target = ingest.CustomFactTable(spark, output)
        case "counts":
            job = partial(counters.stream_filing_counts, read_source_stream("listings"))
            target = counters.filing_count_table(spark, output)
        case "health":
            job = partial(
                counters.stream_download_health, read_source_stream("request_log")
            )
            target = counters.download_health_table(spark, output)
        case "alerts":
            job = partial(
                alerts.stream_alerts,
                read_source_stream("listings"),
                inputs.table("lookups"),
            )
            target = alerts.get_alert_table(spark, output)
        case _:
            streams = map(read_source_stream, _STREAMING_TABLES)
            job = partial(
                arrivals.stream_arrivals,
                *streams,
                disorder=options.disorder,
                landed=read_landed_tables,
            )
            target = arrivals.get_arrival_table(spark, output)
    streaming_query = job(target, f"{output}/checkpoint", options.every)
    streaming_query.awaitTermination()
    if options.job == "arrivals":
        watermark = (
            None if options.settle else arrivals.final_watermark(streaming_query)
        )
        arrivals.reconcile_arrivals(*read_landed_tables(), target, watermark)


def _download_feeds(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.feed_files:
        return read_feed_files(spark, options.feed_files).filter(
            options.months.covers()
        )
    if options.tables:
        return (
            Inputs(spark, options.tables)
            .to_parse("feeds")
            .filter(options.months.covers())
        )
    return download.download_feeds(
        spark,
        options.months,
        options.download_to,
        _build_fetch_policy(options),
        options.base_url,
    )


def _load_downloads(
    spark: SparkSession, options: Namespace, urls: DataFrame
) -> Downloads:
    if options.tables:
        return Inputs(spark, options.tables).downloads()
    download.download_filings(urls, options.download_to, _build_fetch_policy(options))
    return download.landed_downloads(spark, options.download_to)


def _build_fetch_policy(options: Namespace) -> FetchPolicy:
    return replace(
        download.HOST_POLICY,
        timeout=options.timeout,
        user_agent=options.user_agent,
        requests_per_second=options.requests_per_second,
    )


def _create_request_df(
    spark: SparkSession, table_name: str, **columns: object
) -> DataFrame:
    return spark.createDataFrame([columns], SCHEMAS[table_name])
