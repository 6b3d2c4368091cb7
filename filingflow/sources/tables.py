"""Schemas and readers for the input tables, each stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.sources.rowwise import get_parsing_task_count
from filingflow.storage.paths import SharedPath

SCHEMAS = {
    "feeds": (
        "feed_id bigint, url string, feed_year int, feed_month int, fetched_at timestamp, "
        "payload binary"
    ),
    "archives": "url string, fetched_at timestamp, payload binary",
    "damaged_archives": "url string, fetched_at timestamp, payload binary",
    "single_files": "url string, fetched_at timestamp, payload binary",
    "mirror_files": "target_path string, size_bytes bigint, modified_at timestamp",
    "request_log": (
        "request_id bigint, url string, requested_at timestamp, http_code int, "
        "redirect_url string, elapsed_ms int"
    ),
    "listings": (
        "listing_id bigint, batch_seq bigint, received_at timestamp, filing_id string, cik string, "
        "company_name string, form_type string, filing_date string, period_text string, "
        "pub_date string, sic string, item_link string, guid string, "
        "enclosure_urls array<string>, raw_xml string"
    ),
    "xbrl_elements": (
        "filing_id string, pos int, cik string, elem_name string, context_ref string, "
        "unit_ref string, decimals string, is_nil boolean, elem_text string"
    ),
    "xbrl_contexts": (
        "filing_id string, pos int, context_id string, instant_text string, start_text string, "
        "end_text string, dims array<struct<axis: string, axis_member: string>>"
    ),
    "filing_docs": "filing_id string, url string, fetched_at timestamp, html string",
    "company_names": "cik string, company_name string",
    "lookups": (
        "lookup_id bigint, cik string, company_name string, form_type string, date_from date, "
        "date_to date, owner_mode string, max_count int"
    ),
    "searches": "search_id bigint, search_kind string, search_text string",
    "standard_concepts": "standard_concept string, label_text string, definition string",
    "concept_labels": "label_id bigint, cik string, concept string, label_text string",
    "concept_reviews": (
        "review_id bigint, cik string, concept string, reviewed_at timestamp, "
        "standard_concept string"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of documents or archives, repartitioning if needed to parse it on all cores.

    A table that already has a row group per core is read as is, without a shuffle.
    """
    df = read_table(spark, folder, name)
    task_count = get_parsing_task_count(df)
    return df.repartition(task_count, df.columns[0]) if task_count else df


def register_views(spark: SparkSession, folder: str) -> None:
    """Register each input table found in the folder as a temporary view of the same name."""
    for name in SCHEMAS:
        if SharedPath(spark, table_path(folder, name)).exists():
            read_table(spark, folder, name).createOrReplaceTempView(name)
