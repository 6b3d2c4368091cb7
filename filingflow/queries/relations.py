"""Queries on relationships between companies and between filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.operators import relations
from filingflow.queries.inputs import Inputs


def company_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies into families (connected components) linked by shared names."""
    return relations.find_company_families(Inputs(spark, folder).table("company_names"))


def referenced_document_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the other filings each document links to, directly or transitively."""
    return relations.compute_document_reach(
        Inputs(spark, folder).to_parse("filing_docs")
    )
