"""Queries on feed documents, their items, and the filing index built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.operators import index
from filingflow.plans.export import export_index
from filingflow.queries.inputs import REPORTING_YEARS, Inputs
from filingflow.sources import feeds
from filingflow.sources.months import get_landed_months, month_range
from filingflow.storage.scratch import create_scratch_folder


def feed_month_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed arrival and parse status, with item counts, per month of the reporting years."""
    feeds_df = Inputs(spark, folder).to_parse("feeds").filter(REPORTING_YEARS.covers())
    return feeds.get_feed_status(month_range(spark, REPORTING_YEARS), feeds_df)


def feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count items per month from the first landed feed to the last, including missing months."""
    feeds_df = Inputs(spark, folder).table("feeds")
    return feeds.count_feed_items(
        month_range(spark, get_landed_months(feeds_df)), feeds_df
    )


def feed_item_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List each feed item with its position, raw XML, title, summary and publication time."""
    return index.build_item_listing(Inputs(spark, folder).items())


def filing_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the typed index for all years, linking each row to its filing and source feed item."""
    return index.build_filing_index(
        index.extract_index_fields(Inputs(spark, folder).items())
    )


def filing_index_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the filing index for the reporting years to CSV and read it back."""
    output_path = f"{create_scratch_folder(spark, 'export')}/delivery"
    return export_index(
        Inputs(spark, folder).to_parse("feeds"), REPORTING_YEARS, output_path
    )
