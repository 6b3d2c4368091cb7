"""Queries on filing archives and the facts they contain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.operators import calculations, facts
from filingflow.operators.index import build_filing_index, extract_index_fields
from filingflow.plans import extracts
from filingflow.plans.archive_store import UNLISTED_PARTITION, ArchiveStore
from filingflow.plans.export import export_facts
from filingflow.plans.fact_store import FactStore
from filingflow.plans.row_tables import build_row_tables
from filingflow.queries.inputs import REPORTING_YEARS, Inputs
from filingflow.sources.archives import select_instance
from filingflow.sources.months import MONTH_COLUMNS, Months, get_landed_months
from filingflow.storage.scratch import materialize, create_scratch_folder


def custom_facts_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the custom facts for the reporting years to CSV and read them back."""
    inputs = Inputs(spark, folder)
    output = f"{create_scratch_folder(spark, 'export')}/delivery"
    return export_facts(
        inputs.to_parse("feeds"), inputs.table("archives"), REPORTING_YEARS, output
    )


def extract_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the custom facts for all years, with filing, company, unit and unscaled value."""
    inputs = Inputs(spark, folder)
    index = materialize(build_filing_index(extract_index_fields(inputs.items())))
    return facts.extract_facts(index, inputs.table("archives"))


def fact_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored facts after loading half the months, resuming, and reloading the last."""
    inputs = Inputs(spark, folder)
    store = FactStore(spark, create_scratch_folder(spark, "fact-store"))
    fields = materialize(extract_index_fields(inputs.items()))
    archives = inputs.table("archives")
    months = list(get_landed_months(inputs.table("feeds")))
    if months:
        first = months[0]
        middle = months[len(months) // 2]
        last = months[-1]
        store.load(fields, archives, Months(first, middle))
        store.load(fields, archives, Months(first, last))
        store.load(fields, archives, Months(last, last), reload=True)
    return store.facts.read().drop("recovered")


def fact_store_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored facts after recovering intact facts from malformed instances."""
    inputs = Inputs(spark, folder)
    store = FactStore(spark, create_scratch_folder(spark, "fact-store"))
    fields = materialize(extract_index_fields(inputs.items()))
    archives = inputs.table("archives")
    store.load(fields, archives, get_landed_months(inputs.table("feeds")))
    store.repair(archives)
    return store.facts.read()


def archives_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored archives by listing month, after reloading the last month."""
    inputs = Inputs(spark, folder)
    store = ArchiveStore(spark, create_scratch_folder(spark, "archives"))
    archives = inputs.table("archives")
    items = materialize(inputs.items().select(*MONTH_COLUMNS, "guid", "enclosure_urls"))
    last_month = max(store.load(items, archives))
    if last_month != UNLISTED_PARTITION:
        store.load(items, archives, reload=Months(last_month, last_month))
    return store.read().select(
        "url",
        *MONTH_COLUMNS,
        "fetched_at",
        F.length("payload").cast("long").alias("size_bytes"),
        F.sha2("payload", 256).alias("sha256"),
    )


def archive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw filings into row tables and return their reported amounts."""
    inputs = Inputs(spark, folder)
    tables_folder = create_scratch_folder(spark, "row-tables")
    build_row_tables(inputs.to_parse("feeds"), inputs.downloads(), tables_folder)
    return Inputs(spark, tables_folder).reports()


def archive_member_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the members of every readable archive, with size, checksum and number of copies."""
    archives = Inputs(spark, folder).to_parse("archives")
    return extracts.inventory_archives(
        archives, create_scratch_folder(spark, "inventory")
    )


def archive_instance_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the member selected as each archive's instance, or the reason there is none."""
    selected = select_instance(
        Inputs(spark, folder).to_parse("archives").select("url", "payload")
    )
    status = F.coalesce("reason", F.lit("ok")).alias("status")
    return selected.select(
        "url", status, "member_name", "member_pos", "size_bytes", "candidates"
    )


def instance_shredding(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each instance's facts as raw text, numbered in order, with their context periods."""
    archives = Inputs(spark, folder).to_parse("archives")
    return extracts.extract_raw_facts(
        archives, create_scratch_folder(spark, "raw-facts")
    )


def malformed_instance_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover facts from malformed instances, in the same format as other facts."""
    return facts.recover_facts(
        Inputs(spark, folder).to_parse("archives").select("url", "payload")
    )


def damaged_instance_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover facts from archives that were quarantined as possibly corrupt."""
    damaged_archives = Inputs(spark, folder).to_parse("damaged_archives")
    return facts.recover_facts(damaged_archives.select("url", "payload"))


def run_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rejects from the index, fact and mirror jobs, with stage and reason."""
    inputs = Inputs(spark, folder)
    downloads = inputs.downloads()
    output = create_scratch_folder(spark, "rejects")
    return extracts.extract_all_rejects(inputs.to_parse("feeds"), downloads, output)


def calculation_tree_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return all concepts that roll up into each filing's totals, with depth and net weight."""
    archives = Inputs(spark, folder).to_parse("archives").select("url", "payload")
    return calculations.calculation_closure(archives)


def calculation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each filing's totals equal their declared weighted sums."""
    archives = Inputs(spark, folder).to_parse("archives").select("url", "payload")
    return calculations.check_totals(archives)
