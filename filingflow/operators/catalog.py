"""Build and query the catalog, which stores one filing per company and publication date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.dates import (
    parse_compact_date,
    parse_publication_date,
    parse_publication_timestamp,
)
from filingflow.operators.keyed import attach, latest_per_key
from filingflow.operators.rejects import filter_valid

CATALOG_KEY = ("company", "published")
CATALOG_VALUES = ("rss_link", "xbrl_link", "form_type", "rpt_period", "full_rss")

# Extended key that distinguishes a company's same-day filings.
PER_FILING_KEY = (*CATALOG_KEY, "filing_id")

# Ordering columns for last-write-wins deduplication of listings and raw feed items, respectively.
LISTING_ORDER = ("batch_seq", "published_at", "filing_id", "listing_id")
FEED_ORDER = ("fetched_at", "published_at", "filing_id", "feed_id", "item_pos")


def to_catalog_rows(
    items: DataFrame, order_cols: Sequence[str] = LISTING_ORDER
) -> DataFrame:
    """Project listings or feed items to the catalog columns plus ``order_cols``.

    Rows with a null key column get a rejection ``reason``.
    """
    reject_reason = F.when(F.col("company").isNull(), "no_company").when(
        F.col("published").isNull(), "no_publication_date"
    )
    return items.withColumns(
        {
            "company": F.col("company_name"),
            "published": parse_publication_date("pub_date"),
            "published_at": parse_publication_timestamp("pub_date"),
            "rss_link": F.col("item_link"),
            "xbrl_link": F.coalesce(F.get("enclosure_urls", 0), "guid"),
            "rpt_period": parse_compact_date("period_text"),
            "full_rss": F.col("raw_xml"),
        }
    ).select(*CATALOG_KEY, *CATALOG_VALUES, *order_cols, reject_reason.alias("reason"))


def find_key_collisions(listings: DataFrame) -> DataFrame:
    """Return filings overwritten in the catalog by another filing of the same company and date."""
    valid_rows = filter_valid(to_catalog_rows(listings)).select(
        *CATALOG_KEY, "form_type", *LISTING_ORDER
    )
    candidates = latest_per_key(valid_rows, PER_FILING_KEY, LISTING_ORDER)
    latest = latest_per_key(candidates, CATALOG_KEY, LISTING_ORDER).select(
        *CATALOG_KEY,
        F.col("filing_id").alias("kept_filing_id"),
        F.col("form_type").alias("kept_form"),
    )
    return (
        attach(candidates, latest, CATALOG_KEY)
        .filter(F.col("filing_id") != F.col("kept_filing_id"))
        .withColumnsRenamed({"filing_id": "lost_filing_id", "form_type": "lost_form"})
        .select(
            *CATALOG_KEY, "lost_filing_id", "lost_form", "kept_filing_id", "kept_form"
        )
    )


def lookup_catalog_range(catalog: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each lookup's company rows from ``date_from`` to ``date_to``, oldest first.

    Both bounds are inclusive, and null means unbounded. Each lookup is exploded into the quarters
    it covers, which reduces skew for frequently requested companies and avoids joining rows far
    outside the range. The catalog key allows one row per company and day, so the number of days
    bounds the size of each result.
    """
    by_quarter = catalog.withColumn("quarter", _quarter_number("published"))
    quarter_bounds = by_quarter.groupBy("company").agg(
        F.min("quarter").alias("first_quarter"), F.max("quarter").alias("last_quarter")
    )
    start = F.greatest(_quarter_number("date_from"), "first_quarter")
    end = F.least(_quarter_number("date_to"), "last_quarter")
    requests = lookups.select(
        "lookup_id", F.col("company_name").alias("company"), "date_from", "date_to"
    )
    requested_quarters = attach(requests, quarter_bounds, ["company"]).withColumn(
        "quarter", F.explode(F.when(start <= end, F.sequence(start, end)))
    )
    row_number = F.row_number().over(
        Window.partitionBy("lookup_id").orderBy("published")
    )
    return (
        attach(requested_quarters, by_quarter, ["company", "quarter"])
        .filter(_in_date_range(F.col("published"), "date_from", "date_to"))
        .select("lookup_id", row_number.alias("place"), *catalog.columns)
    )


def _quarter_number(date_col: str) -> Column:
    return F.year(date_col) * 4 + F.quarter(date_col)


def _in_date_range(date_col: Column, start_col: str, end_col: str) -> Column:
    return date_col.between(
        F.coalesce(start_col, date_col), F.coalesce(end_col, date_col)
    )
