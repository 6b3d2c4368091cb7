"""Header, context, fact and data quality queries on XBRL instances stored as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.operators import headers, quality
from filingflow.plans.extracts import extract_custom_facts
from filingflow.queries.inputs import Inputs
from filingflow.storage.scratch import create_scratch_folder


def filing_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row of document and company metadata per XBRL instance."""
    return headers.extract_filing_headers(Inputs(spark, folder).elements())


def filing_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing's contexts with their parsed reporting periods."""
    return Inputs(spark, folder).contexts().drop("dims")


def custom_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract custom facts with their periods and typed, scaled values."""
    inputs = Inputs(spark, folder)
    output_path = create_scratch_folder(spark, "custom-facts")
    return extract_custom_facts(
        inputs.elements(), inputs.table("xbrl_contexts"), output_path
    )


def attach_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Join custom facts to their filing headers."""
    return headers.attach_headers(
        custom_fact_rows(spark, folder), filing_headers(spark, folder)
    )


def instance_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute data quality metrics for each XBRL instance.

    Covers duplicate rows, dangling context references, unused contexts, and invalid dates
    and numbers.
    """
    inputs = Inputs(spark, folder)
    return quality.compute_instance_quality(
        inputs.elements(), inputs.table("xbrl_contexts")
    )


def conflicting_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate facts with conflicting amounts within a filing."""
    return quality.find_conflicting_facts(Inputs(spark, folder).elements())


def header_listing_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find filings whose header and feed listing differ, or where either is missing."""
    return quality.find_header_mismatches(
        Inputs(spark, folder).filings(), filing_headers(spark, folder)
    )
