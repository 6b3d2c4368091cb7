"""Parse raw feeds and archives into the row tables used by all lookups and analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingflow.operators.index import get_item_rejects
from filingflow.operators.keyed import attach
from filingflow.operators.mirror import (
    Downloads,
    build_archive_targets,
    choose_sources,
    route_items,
    with_archive_payloads,
)
from filingflow.operators.ordered import with_running_total
from filingflow.operators.rejects import filter_valid, get_rejects
from filingflow.plans.extracts import save_rejects
from filingflow.sources.feeds import parse_feed_items
from filingflow.sources.instances import shred_archives
from filingflow.sources.tables import SCHEMAS, table_path
from filingflow.storage.scratch import materialize


def build_row_tables(feeds: DataFrame, downloads: Downloads, output: str) -> None:
    """Write the ``listings``, ``xbrl_elements`` and ``xbrl_contexts`` tables to a new folder.

    Every item with a filing id becomes a listing. A filing's instance is read once, from its
    first item whose archive or loose files have been landed.
    """
    missing_id_reason = F.when(F.isnull("filing_id"), "missing_field")
    validated = materialize(parse_feed_items(feeds)).withColumn(
        "reason", F.when(F.col("well_formed"), missing_id_reason).otherwise("bad_xml")
    )
    items = filter_valid(validated)
    _write(_as_listings(items), output, "listings")

    targets = build_archive_targets(route_items(items))
    sources = materialize(choose_sources(targets, downloads, per="filing_id"))
    archives = with_archive_payloads(filter_valid(sources), downloads).select(
        "filing_id", "cik", "payload"
    )
    # Zip and explode elements and contexts together, so that one parse populates both tables.
    elements_and_contexts = F.inline_outer(F.arrays_zip("elements", "contexts"))
    shredded = materialize(
        shred_archives(archives).select(
            "filing_id", "cik", "reason", elements_and_contexts
        )
    )
    for column in ("elements", "contexts"):
        non_null_rows = shredded.filter(F.isnotnull(column))
        _write(
            non_null_rows.select("filing_id", "cik", f"{column}.*"),
            output,
            f"xbrl_{column}",
        )

    unrouted_filings = items.select("filing_id").subtract(sources.select("filing_id"))
    filing_reasons = (
        unrouted_filings.withColumn("reason", F.lit("missing_field"))
        .union(sources.select("filing_id", "reason"))
        .union(shredded.select("filing_id", "reason"))
    )
    save_rejects(
        output,
        get_item_rejects(validated),
        get_rejects(filing_reasons, "archive", F.col("filing_id")),
    )


def _as_listings(items: DataFrame) -> DataFrame:
    """Assign listing ids in arrival order and set ``batch_seq`` to the feed month (``yyyyMM``)."""
    item_counts = items.groupBy("feed_id", "fetched_at").agg(
        (F.max("item_pos") + 1).alias("items")
    )
    offsets = with_running_total(
        item_counts, [], ["fetched_at", "feed_id"], F.col("items")
    ).select("feed_id", (F.col("running") - F.col("items")).alias("earlier_items"))
    return attach(items, offsets, ["feed_id"]).withColumns(
        {
            "listing_id": F.col("earlier_items") + F.col("item_pos") + 1,
            "batch_seq": (F.col("feed_year") * 100 + F.col("feed_month")).cast("long"),
            "received_at": F.col("fetched_at"),
        }
    )


def _write(df: DataFrame, output: str, table_name: str) -> None:
    df.select(StructType.fromDDL(SCHEMAS[table_name]).names).write.parquet(
        table_path(output, table_name)
    )
