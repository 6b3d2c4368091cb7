"""Queries that plan, populate and audit the mirror of filing archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.operators import mirror
from filingflow.operators.index import ITEM
from filingflow.operators.rejects import filter_valid
from filingflow.plans import extracts
from filingflow.plans.mirror import Mirror, mirror_months
from filingflow.queries.inputs import REPORTING_YEARS, Inputs
from filingflow.sources.archives import list_archive_members
from filingflow.storage.mirror_folder import read_mirror
from filingflow.storage.scratch import materialize, create_scratch_folder


def mirror_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's route, mirror path and whether its download is pending."""
    inputs = Inputs(spark, folder)
    targets = inputs.targets().select(*ITEM, "route", "source_url", "target_path")
    return mirror.with_pending_flag(materialize(targets), inputs.table("mirror_files"))


def loose_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the XML and schema files to download for items without an enclosure, in feed order."""
    files = mirror.explode_loose_files(Inputs(spark, folder).targets())
    return files.select(
        *ITEM, "target_path", "member_pos", "member_name", "url"
    ).dropna()


def mirror_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing archives for the reporting years and return the outcome per path."""
    inputs = Inputs(spark, folder)
    run = mirror_months(
        inputs.to_parse("feeds"),
        inputs.downloads(),
        Mirror(spark, create_scratch_folder(spark, "mirror")),
        REPORTING_YEARS,
        also_held=inputs.table("mirror_files"),
    )
    return run.outcomes()


def mirror_single_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the default month into an empty folder and list the stored archives' members."""
    inputs = Inputs(spark, folder)
    target = Mirror(spark, create_scratch_folder(spark, "mirror"))
    mirror_months(inputs.table("feeds"), inputs.downloads(), target)
    stored_archives = read_mirror(target.manifest.read(), target.folder)
    return list_archive_members(stored_archives).drop("content", "reason")


def mirror_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify mirror files as valid, missing, partially written or unlisted."""
    inputs = Inputs(spark, folder)
    return mirror.audit_mirror(
        inputs.targets(), inputs.table("archives"), inputs.table("mirror_files")
    )


def loose_file_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the files of each filing without an enclosure into a ZIP, and list its members."""
    inputs = Inputs(spark, folder)
    output_folder = create_scratch_folder(spark, "packed")
    archives = extracts.pack_loose_filings(
        inputs.items(), inputs.downloads(), output_folder
    )
    return filter_valid(list_archive_members(archives)).drop("content")


def loose_filing_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract company-specific facts from filings without an enclosure."""
    inputs = Inputs(spark, folder)
    output_folder = create_scratch_folder(spark, "loose-facts")
    return extracts.extract_loose_facts(
        inputs.items(), inputs.downloads(), output_folder
    )
