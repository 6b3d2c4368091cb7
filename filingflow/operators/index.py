"""Build the typed filing index from feed items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions.dates import (
    parse_compact_date,
    parse_publication_timestamp,
    parse_us_date,
)
from filingflow.operators.rejects import filter_valid, union_rejects, get_rejects
from filingflow.sources.feeds import validate_feed_documents
from filingflow.sources.months import MONTH_COLUMNS

ITEM = ["feed_id", "item_pos"]

# Items missing any of these fields are excluded from the index.
REQUIRED_FIELDS = ("company_name", "form_type", "filing_date", "cik")


def item_key() -> Column:
    """Return the key that identifies an item in reports: ``feed_id:item_pos``."""
    return F.concat_ws(":", *ITEM)


def extract_index_fields(items: DataFrame) -> DataFrame:
    """Select the raw index fields and add a reject ``reason`` to items that cannot be indexed."""
    is_incomplete = F.concat(*REQUIRED_FIELDS).isNull()
    reason = F.when(~F.col("well_formed"), "bad_xml").when(
        is_incomplete, "missing_field"
    )
    return items.select(
        *REQUIRED_FIELDS,
        "period_text",
        "guid",
        "filing_id",
        *MONTH_COLUMNS,
        *ITEM,
        reason.alias("reason"),
    )


def build_filing_index(validated_items: DataFrame) -> DataFrame:
    """Return a typed row per valid item. ``id`` is the archive URL; unparseable dates are null."""
    return filter_valid(validated_items).select(
        F.col("company_name").alias("companyname"),
        F.col("form_type").alias("formtype"),
        parse_us_date("filing_date").alias("filingdate"),
        "cik",
        parse_compact_date("period_text").alias("period"),
        F.col("guid").alias("id"),
        "filing_id",
        *MONTH_COLUMNS,
        *ITEM,
    )


def build_item_listing(items: DataFrame) -> DataFrame:
    """Return every item with its raw XML, title, summary, filing ID and publication timestamp."""
    published_at = parse_publication_timestamp("pub_date").alias("published_at")
    return items.select(
        *ITEM, "raw_xml", "well_formed", "title", "summary", "filing_id", published_at
    )


def flag_items_without_archive(validated_items: DataFrame) -> DataFrame:
    """Set a reject reason on otherwise valid items with no archive URL to extract facts from."""
    missing_url_reason = F.when(F.col("guid").isNull(), "no_archive_url")
    return validated_items.withColumn(
        "reason", F.coalesce("reason", missing_url_reason)
    )


def get_item_rejects(validated_items: DataFrame) -> DataFrame:
    """Return rejects for items that failed validation."""
    return get_rejects(validated_items, "item", item_key())


def get_feed_rejects(feeds: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Return rejects for feeds that failed to download or parse, and ``months`` with no feed."""
    feed_rejects = get_rejects(validate_feed_documents(feeds), "feed", F.col("feed_id"))
    if months is None:
        return feed_rejects
    missing_months = months.join(
        feeds.select(MONTH_COLUMNS).distinct(), MONTH_COLUMNS, "left_anti"
    )
    flagged_months = missing_months.withColumn("reason", F.lit("no_feed"))
    return union_rejects(
        feed_rejects, get_rejects(flagged_months, "month", F.col("file_name"))
    )
