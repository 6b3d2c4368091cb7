"""Check queries on raw feeds and archives against plain Python reference implementations."""

from __future__ import annotations

from functools import cache

import pytest

from filingflow.queries import archives, catalog, feeds, mirror, streams
from tests.brute_force import BruteForce
from tests.comparing import assert_has_columns, assert_same_rows, rows

EXPECTED_SCHEMAS = {
    feeds.feed_month_status: (
        "feed_year int, feed_month int, file_name string, status string, documents bigint, "
        "good_documents bigint, channel_title string, item_count bigint"
    ),
    feeds.feed_counts: "feed_year int, feed_month int, file_name string, item_count bigint",
    feeds.feed_item_listing: (
        "feed_id bigint, item_pos int, raw_xml string, well_formed boolean, title string, "
        "summary string, filing_id string, published_at timestamp"
    ),
    feeds.filing_index: (
        "companyname string, formtype string, filingdate date, cik string, period date, "
        "id string, filing_id string, feed_year int, feed_month int, feed_id bigint, item_pos int"
    ),
    feeds.filing_index_export: (
        "companyname string, formtype string, filingdate date, cik string, period date, id string"
    ),
    archives.custom_facts_export: (
        "company_name string, doc_type string, fiscal_year int, period_date date, "
        "period_end date, symbol string, amendment_flag boolean, xbrl string, value double, "
        "value_text string"
    ),
    archives.extract_facts: (
        "filing_id string, cik string, feed_year int, feed_month int, doc_type string, "
        "company_name string, symbol string, amendment_flag boolean, fiscal_year int, "
        "period_end date, fact_no int, xbrl string, concept string, period_date date, "
        "context_end date, unit_ref string, decimals string, value_kind string, value double, "
        "value_text string, value_exact decimal(38,10)"
    ),
    archives.fact_store_load: (
        "url string, fact_no int, cik string, feed_year int, feed_month int, concept string, "
        "context_start date, context_end date, unit_ref string, decimals string, "
        "value_exact decimal(38,10), value_text string"
    ),
    archives.archives_by_month: (
        "url string, feed_year int, feed_month int, fetched_at timestamp, size_bytes bigint, "
        "sha256 string"
    ),
    archives.archive_member_inventory: (
        "url string, member_pos int, member_name string, size_bytes bigint, sha256 string, "
        "copies bigint"
    ),
    archives.archive_instance_choice: (
        "url string, status string, member_name string, member_pos int, size_bytes bigint, "
        "candidates int"
    ),
    archives.instance_shredding: (
        "url string, fact_no int, elem_name string, context_ref string, unit_ref string, "
        "decimals string, is_nil boolean, elem_text string, has_context boolean, "
        "instant_text string, start_text string, end_text string"
    ),
    archives.run_rejects: "stage string, record_key string, reason string",
    archives.calculation_tree_closure: (
        "url string, total_concept string, summand_concept string, depth int, weight double, "
        "is_leaf boolean"
    ),
    archives.calculation_check: (
        "url string, total_concept string, context_ref string, unit_ref string, "
        "reported decimal(38,6), computed decimal(38,6), summands int, consistent boolean"
    ),
    mirror.mirror_targets: (
        "feed_id bigint, item_pos int, route string, source_url string, target_path string, "
        "pending boolean"
    ),
    mirror.loose_files: (
        "feed_id bigint, item_pos int, target_path string, member_pos int, member_name string, "
        "url string"
    ),
    mirror.mirror_year_range: "target_path string, status string, size_bytes bigint, sha256 string",
    mirror.mirror_single_month: (
        "target_path string, member_pos int, member_name string, size_bytes bigint, sha256 string"
    ),
    mirror.mirror_audit: (
        "target_path string, status string, stored_bytes bigint, expected_bytes bigint"
    ),
    mirror.loose_file_packing: (
        "target_path string, member_pos int, member_name string, size_bytes bigint, sha256 string"
    ),
    mirror.loose_filing_facts: (
        "target_path string, fact_no int, xbrl string, period_date date, value_kind string, "
        "value double, value_text string, value_exact decimal(38,10)"
    ),
    catalog.catalog_rebuild: (
        "company string, published date, rss_link string, xbrl_link string, form_type string, "
        "rpt_period date, full_rss string"
    ),
    streams.stream_mirror: "target_path string, feed_id bigint, route string, sha256 string",
    streams.stream_fact_extraction: (
        "url string, fact_no int, company_name string, doc_type string, fiscal_year int, "
        "xbrl string, period_date date, value double, value_text string, "
        "value_exact decimal(38,10)"
    ),
}

brute_force = cache(BruteForce)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_matches_brute_force(results, folder, query):
    assert_has_columns(results[query, folder].result(), EXPECTED_SCHEMAS[query])
    expected = getattr(brute_force(folder), query.__name__)()
    assert_same_rows(rows(results[query, folder].result()), expected)
