"""Queries on current filings, company history and filing statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.operators import filing_statistics, filings
from filingflow.operators.headers import extract_filing_headers
from filingflow.plans.extracts import extract_current_filings
from filingflow.queries.inputs import Inputs
from filingflow.storage.scratch import create_scratch_folder


def current_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate repeated and corrected listings to one typed index row per filing."""
    listings_df = Inputs(spark, folder).table("listings")
    return extract_current_filings(listings_df, create_scratch_folder(spark, "filings"))


def company_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List the companies in the index and the names they filed under."""
    return filings.company_directory(Inputs(spark, folder).filings())


def company_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each company's name history with effective date ranges (SCD Type 2)."""
    return filings.build_name_history(Inputs(spark, folder).filings())


def ticker_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's ticker symbols with their first and last filing dates."""
    inputs = Inputs(spark, folder)
    return filings.build_ticker_history(
        inputs.filings(), extract_filing_headers(inputs.elements())
    )


def amendment_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link each amendment to its original filing."""
    return filings.build_amendment_links(Inputs(spark, folder).filings())


def listing_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return a field-level change log for filings relisted with different values."""
    return filings.find_listing_corrections(Inputs(spark, folder).table("listings"))


def filing_volume_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count filings, companies and amendments by year, month and form type, with subtotals."""
    return filing_statistics.compute_filing_volume(Inputs(spark, folder).filings())


def filing_lag_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the lag from period end to filing date by year and form type."""
    return filing_statistics.compute_filing_lag_stats(Inputs(spark, folder).filings())


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each company's sequence of quarterly and annual reports."""
    return filing_statistics.find_reporting_gaps(Inputs(spark, folder).filings())
