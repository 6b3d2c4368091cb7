"""Queries that resolve company searches and filing lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.operators import lookups
from filingflow.queries.inputs import Inputs


def company_name_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches in ``company_names`` for each name search."""
    inputs = Inputs(spark, folder)
    return lookups.search_companies(
        inputs.table("company_names"), inputs.searches("name")
    )


def company_filings_by_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return all filings that match a requested company and form type."""
    inputs = Inputs(spark, folder)
    return lookups.get_company_filings(
        inputs.filings().drop("sic"), inputs.table("lookups")
    )


def browse_company_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest filings for each request's company, form type and cutoff date."""
    inputs = Inputs(spark, folder)
    return lookups.browse_filings(inputs.filings(), inputs.table("lookups"))


def annual_report_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed documents of each requested company's latest 100 annual reports."""
    inputs = Inputs(spark, folder)
    return lookups.get_annual_reports(
        inputs.filings(), inputs.to_parse("filing_docs"), inputs.table("lookups")
    )


def search_to_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest annual report of each company matched by a name search."""
    inputs = Inputs(spark, folder)
    return lookups.get_latest_reports_by_name(
        inputs.filings(), inputs.to_parse("filing_docs"), inputs.searches("name")
    )
