"""Queries on the text and tables of filing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.operators import documents, wording
from filingflow.operators.tie_out import tie_out
from filingflow.queries.inputs import Inputs


def html_document_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each document's root tag, title and visible text."""
    html_df = Inputs(spark, folder).to_parse("filing_docs").select("filing_id", "html")
    return documents.html_documents(html_df)


def document_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Split each document into its numbered items, such as Business and Risk Factors."""
    return documents.document_sections(Inputs(spark, folder).to_parse("filing_docs"))


def document_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each document's table cells and parse their amounts."""
    return documents.table_cells(Inputs(spark, folder).to_parse("filing_docs"))


def document_amount_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile amounts in document tables against XBRL facts, keeping unmatched amounts."""
    return tie_out(document_table_cells(spark, folder), Inputs(spark, folder).reports())


def document_text_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each full-text search query."""
    inputs = Inputs(spark, folder)
    return wording.search_documents(
        inputs.to_parse("filing_docs"), inputs.searches("text")
    )


def annual_report_text_change(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the text change between each company's consecutive annual reports."""
    inputs = Inputs(spark, folder)
    return wording.compute_text_change(inputs.filings(), inputs.to_parse("filing_docs"))
