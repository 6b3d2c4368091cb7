"""Queries that load and read the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.operators.catalog import lookup_catalog_range, find_key_collisions
from filingflow.operators.slices import split_into_slices
from filingflow.plans.catalog import Catalog, rebuild_catalog, upsert_catalog
from filingflow.queries.inputs import NUM_LOADS, Inputs
from filingflow.storage.scratch import create_scratch_folder


def catalog_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the catalog from all raw feeds and return it."""
    catalog = Catalog(spark, create_scratch_folder(spark, "catalog"))
    rebuild_catalog(Inputs(spark, folder).items(), catalog)
    return catalog.read()


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all batches of listings, oldest first, and return the resulting catalog."""
    catalog = Catalog(spark, create_scratch_folder(spark, "catalog"))
    for batch in split_into_slices(
        Inputs(spark, folder).table("listings"), F.col("batch_seq"), NUM_LOADS
    ):
        upsert_catalog(batch, catalog)
        catalog.entries.expire()
    return catalog.read()


def catalog_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored catalog rows that match each lookup's company and date range."""
    inputs = Inputs(spark, folder)
    catalog = Catalog(spark, create_scratch_folder(spark, "catalog"))
    upsert_catalog(inputs.table("listings"), catalog, reset=True)
    output_columns = [
        "company",
        "published",
        "form_type",
        "rpt_period",
        "rss_link",
        "xbrl_link",
    ]
    return lookup_catalog_range(
        catalog.read().select(output_columns), inputs.table("lookups")
    )


def catalog_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the filings dropped because the catalog keeps only one per company and day."""
    return find_key_collisions(Inputs(spark, folder).table("listings"))
