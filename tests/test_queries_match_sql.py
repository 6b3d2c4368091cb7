"""Check that every query expressible in SQL returns the same rows as its DuckDB reference."""

from __future__ import annotations

import pytest

from filingflow.queries import (
    catalog,
    catalog_sql,
    concepts,
    concepts_sql,
    documents,
    documents_sql,
    downloads,
    downloads_sql,
    facts,
    facts_sql,
    filings,
    filings_sql,
    financials,
    financials_sql,
    inputs_sql,
    lookups,
    lookups_sql,
    relations,
    relations_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    filings.current_filings: inputs_sql.CURRENT_FILINGS,
    filings.company_directory: filings_sql.COMPANY_DIRECTORY,
    filings.company_name_history: filings_sql.COMPANY_NAME_HISTORY,
    filings.ticker_history: filings_sql.TICKER_HISTORY,
    filings.amendment_links: filings_sql.AMENDMENT_LINKS,
    filings.listing_corrections: filings_sql.LISTING_CORRECTIONS,
    filings.filing_volume_rollup: filings_sql.FILING_VOLUME_ROLLUP,
    filings.filing_lag_statistics: filings_sql.FILING_LAG_STATISTICS,
    filings.reporting_gaps: filings_sql.REPORTING_GAPS,
    lookups.company_name_search: lookups_sql.COMPANY_NAME_SEARCH,
    lookups.company_filings_by_form: lookups_sql.COMPANY_FILINGS_BY_FORM,
    lookups.browse_company_filings: lookups_sql.BROWSE_COMPANY_FILINGS,
    lookups.annual_report_lookup: lookups_sql.ANNUAL_REPORT_LOOKUP,
    lookups.search_to_latest_report: lookups_sql.SEARCH_TO_LATEST_REPORT,
    catalog.catalog_upsert: catalog_sql.CATALOG_UPSERT,
    catalog.catalog_date_range: catalog_sql.CATALOG_DATE_RANGE,
    catalog.catalog_key_collisions: catalog_sql.CATALOG_KEY_COLLISIONS,
    facts.filing_headers: inputs_sql.FILING_HEADERS,
    facts.filing_contexts: facts_sql.FILING_CONTEXTS,
    facts.custom_fact_rows: facts_sql.CUSTOM_FACT_ROWS,
    facts.attach_headers: facts_sql.ATTACH_HEADERS,
    facts.instance_quality_report: facts_sql.INSTANCE_QUALITY_REPORT,
    facts.conflicting_facts: facts_sql.CONFLICTING_FACTS,
    facts.header_listing_mismatches: facts_sql.HEADER_LISTING_MISMATCHES,
    financials.reported_amounts: financials_sql.REPORTED_AMOUNTS,
    financials.latest_amounts: financials_sql.LATEST_AMOUNTS,
    financials.restated_amounts: financials_sql.RESTATED_AMOUNTS,
    financials.point_in_time_amounts: financials_sql.POINT_IN_TIME_AMOUNTS,
    financials.segment_revenue_shares: financials_sql.SEGMENT_REVENUE_SHARES,
    financials.annual_statement_table: financials_sql.ANNUAL_STATEMENT_TABLE,
    financials.quarterly_revenue_series: financials_sql.QUARTERLY_REVENUE_SERIES,
    financials.yearly_growth: financials_sql.YEARLY_GROWTH,
    financials.industry_peer_ranks: financials_sql.INDUSTRY_PEER_RANKS,
    financials.balance_sheet_check: financials_sql.BALANCE_SHEET_CHECK,
    financials.scale_error_suspects: financials_sql.SCALE_ERROR_SUSPECTS,
    concepts.concept_dictionary: concepts_sql.CONCEPT_DICTIONARY,
    concepts.custom_fact_share: concepts_sql.CUSTOM_FACT_SHARE,
    concepts.custom_concept_churn: concepts_sql.CUSTOM_CONCEPT_CHURN,
    concepts.frequent_custom_concepts: concepts_sql.FREQUENT_CUSTOM_CONCEPTS,
    concepts.similar_filers: concepts_sql.SIMILAR_FILERS,
    documents.html_document_text: documents_sql.HTML_DOCUMENT_TEXT,
    documents.document_sections: documents_sql.DOCUMENT_SECTIONS,
    documents.document_table_cells: documents_sql.DOCUMENT_TABLE_CELLS,
    documents.document_amount_tie_out: documents_sql.DOCUMENT_AMOUNT_TIE_OUT,
    documents.document_text_search: documents_sql.DOCUMENT_TEXT_SEARCH,
    documents.annual_report_text_change: documents_sql.ANNUAL_REPORT_TEXT_CHANGE,
    downloads.download_outcomes: downloads_sql.DOWNLOAD_OUTCOMES,
    downloads.redirect_chains: downloads_sql.REDIRECT_CHAINS,
    relations.company_families: relations_sql.COMPANY_FAMILIES,
    relations.referenced_document_reach: relations_sql.REFERENCED_DOCUMENT_REACH,
    streams.stream_catalog_upsert: streams_sql.STREAM_CATALOG_UPSERT,
    streams.stream_daily_filing_counts: streams_sql.STREAM_DAILY_FILING_COUNTS,
    streams.stream_download_health: streams_sql.STREAM_DOWNLOAD_HEALTH,
    streams.stream_watchlist_alerts: streams_sql.STREAM_WATCHLIST_ALERTS,
    streams.stream_document_arrival: streams_sql.STREAM_DOCUMENT_ARRIVAL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(results, folder, query):
    assert_matches_sql(results[query, folder].result(), REFERENCE_SQL[query], folder)
