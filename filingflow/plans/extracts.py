"""Single-step jobs that return valid rows and write rejected ones to ``<output>/rejects``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.operators import facts
from filingflow.operators.contexts import filing_contexts, resolve_contexts
from filingflow.operators.filings import (
    get_current_filings,
    validate_listings,
    get_listing_rejects,
)
from filingflow.operators.index import (
    get_feed_rejects,
    build_filing_index,
    extract_index_fields,
    get_item_rejects,
    flag_items_without_archive,
)
from filingflow.operators.keyed import attach
from filingflow.operators.mirror import (
    Downloads,
    choose_sources,
    build_loose_targets,
    build_loose_archives,
    get_path_rejects,
)
from filingflow.operators.rejects import (
    REJECT_SCHEMA,
    filter_valid,
    union_rejects,
    get_rejects,
)
from filingflow.sources.archives import list_archive_members
from filingflow.sources.feeds import parse_feed_items
from filingflow.sources.instances import shred_archives
from filingflow.storage.scratch import cached, materialize

logger = logging.getLogger(__name__)


def save_rejects(output: str, *stage_rejects: DataFrame) -> DataFrame:
    """Write the rejects from all stages of a job to one table, and return it as read back."""
    path = f"{output}/rejects"
    rejects = union_rejects(*stage_rejects)
    rejects.write.parquet(path)
    logger.info("records that were set aside are in %s", path)
    return rejects.sparkSession.read.schema(REJECT_SCHEMA).parquet(path)


def extract_current_filings(listings: DataFrame, output: str) -> DataFrame:
    """Return the current filings, rejecting invalid listings."""
    save_rejects(output, get_listing_rejects(validate_listings(listings)))
    return get_current_filings(listings)


def extract_custom_facts(
    elements: DataFrame, contexts: DataFrame, output: str
) -> DataFrame:
    """Extract typed, scaled custom facts from element rows, rejecting those without a context."""
    pruned_elements = elements.drop("cik", "unit_ref", "is_nil")
    periods = filing_contexts(contexts).select("filing_id", "context_id", "period_date")
    # Duplicates are identical rows, so deduplication and the join can share one partitioning.
    custom_facts = (
        facts.custom_facts(pruned_elements)
        .repartition("filing_id", "context_ref")
        .distinct()
    )
    validated = materialize(resolve_contexts(custom_facts, periods))
    save_rejects(
        output, get_rejects(validated, "fact", F.concat_ws("#", "filing_id", "pos"))
    )
    return facts.scale_values(facts.classify_values(filter_valid(validated))).select(
        "filing_id", "pos", "xbrl", "period_date", *facts.VALUE_COLUMNS
    )


def inventory_archives(archives: DataFrame, output: str) -> DataFrame:
    """List all archive members. ``copies`` counts identical members across all archives."""
    validated = materialize(
        list_archive_members(archives.select("url", "payload")).drop("content")
    )
    save_rejects(output, get_rejects(validated, "archive", F.col("url")))
    members = filter_valid(validated)
    copy_counts = members.groupBy("sha256").agg(F.count("*").alias("copies"))
    return attach(members, copy_counts, ["sha256"])


def extract_raw_facts(archives: DataFrame, output: str) -> DataFrame:
    """Extract all facts as untyped rows, rejecting invalid archives and instances."""
    shredded = shred_archives(archives.select("url", "payload"))
    validated = materialize(facts.instance_elements(shredded).drop("pos", "closed"))
    save_rejects(output, facts.fact_rejects(validated))
    return filter_valid(validated).dropna(subset=["fact_no"])


def pack_loose_filings(
    items: DataFrame, downloads: Downloads, output: str
) -> DataFrame:
    """Write one ZIP per loose filing to ``<output>/archives``, rejecting incomplete filings."""
    archives, path_rejects = _write_loose_archives(items, downloads, output)
    save_rejects(output, path_rejects)
    return archives


def extract_loose_facts(
    items: DataFrame, downloads: Downloads, output: str
) -> DataFrame:
    """Extract custom facts from loose filings, which have no archive for the main job to read."""
    archives, path_rejects = _write_loose_archives(items, downloads, output)
    validated = materialize(facts.validate_facts(shred_archives(archives)))
    save_rejects(output, path_rejects, facts.fact_rejects(validated, "target_path"))
    return facts.typed_facts(validated).select(
        "target_path", "fact_no", "xbrl", "period_date", *facts.VALUE_COLUMNS
    )


def extract_all_rejects(
    feeds: DataFrame, downloads: Downloads, output: str
) -> DataFrame:
    """Compute the rejects of the index, fact and mirror jobs without writing their results.

    Nearly all archives are listed and few facts are rejected, so all archives are parsed without
    shuffling their payloads, and only the rejects are joined to the index.
    """
    with cached(parse_feed_items(feeds).drop("raw_xml")) as items:
        fields = extract_index_fields(items)
        indexed_urls = facts.get_indexed_urls(build_filing_index(fields))
        validated = facts.validate_facts(
            shred_archives(downloads.archives.select("url", "payload"))
        )
        return save_rejects(
            output,
            get_feed_rejects(feeds),
            get_item_rejects(flag_items_without_archive(fields)),
            facts.find_missing_archives(indexed_urls, downloads.archives),
            facts.fact_rejects(validated.join(indexed_urls, "url", "left_semi")),
            get_path_rejects(choose_sources(build_loose_targets(items), downloads)),
        )


def _write_loose_archives(
    items: DataFrame, downloads: Downloads, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write ZIPs for the loose filings and return them with the rejects for incomplete filings."""
    with cached(build_loose_targets(items)) as loose_targets:
        sources = materialize(choose_sources(loose_targets, downloads))
    archives = build_loose_archives(
        filter_valid(sources).select("target_path", "route", "urls"), downloads
    )
    return materialize(archives.drop("route"), f"{output}/archives"), get_path_rejects(
        sources
    )
