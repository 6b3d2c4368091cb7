"""The stored catalog of filings, keyed by company and publication date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.functions.dates import to_year_month
from filingflow.operators.catalog import (
    CATALOG_KEY,
    CATALOG_VALUES,
    FEED_ORDER,
    LISTING_ORDER,
    to_catalog_rows,
)
from filingflow.operators.filings import get_listing_rejects
from filingflow.operators.index import get_item_rejects
from filingflow.operators.keyed import latest_per_key
from filingflow.operators.rejects import REJECT_SCHEMA, filter_valid
from filingflow.storage.scratch import cached
from filingflow.storage.stored_table import StoredTable

# The seven catalog columns, the ordering columns for last-write-wins, and the partition column.
CATALOG_SCHEMA = (
    "company string, published date, rss_link string, xbrl_link string, form_type string, "
    "rpt_period date, full_rss string, "
    "batch_seq bigint, published_at timestamp, filing_id string, listing_id bigint, "
    "published_month int"
)


class Catalog:
    """The ``entries`` and ``rejects`` tables under ``path``. Always open with the same key."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] = CATALOG_KEY
    ) -> None:
        self.key = key
        self.entries = StoredTable(
            spark, f"{path}/entries", CATALOG_SCHEMA, ["published_month"], sort_by=key
        )
        self.rejects = StoredTable(spark, f"{path}/rejects", REJECT_SCHEMA, ["stage"])

    def read(self) -> DataFrame:
        """Return the catalog entries, one row per key."""
        return self.entries.read().select(*self.key, *CATALOG_VALUES)


def rebuild_catalog(items: DataFrame, catalog: Catalog) -> None:
    """Overwrite the catalog with the latest record per key from raw feed items.

    Readers see the old catalog until the new one is complete. Any later batch takes precedence
    over these rows.
    """
    validated = to_catalog_rows(items, [*FEED_ORDER, "well_formed"]).withColumn(
        "reason", F.when(F.col("well_formed"), F.col("reason")).otherwise("bad_xml")
    )
    null_batch_columns = {
        name: F.lit(None).cast("long") for name in ("batch_seq", "listing_id")
    }
    with cached(validated):
        latest_entries = latest_per_key(
            _build_entries(validated), catalog.key, FEED_ORDER
        )
        catalog.rejects.overwrite(get_item_rejects(validated))
        catalog.entries.overwrite(latest_entries.withColumns(null_batch_columns))


def upsert_catalog(listings: DataFrame, catalog: Catalog, reset: bool = False) -> None:
    """Upsert a batch of listings into the catalog, or overwrite the catalog if ``reset`` is set.

    Only changed month partitions are rewritten. Each row stores its batch sequence number, so the
    upsert is idempotent and independent of how batches are ordered or grouped.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, catalog.key, LISTING_ORDER)

    validated = to_catalog_rows(listings)
    if reset:
        catalog.rejects.overwrite(get_listing_rejects(validated))
        catalog.entries.overwrite(deduplicate(_build_entries(validated)))
    else:
        catalog.rejects.append(
            get_listing_rejects(validated).subtract(catalog.rejects.read())
        )
        catalog.entries.merge(_build_entries(validated), deduplicate)


def _build_entries(validated: DataFrame) -> DataFrame:
    return filter_valid(validated).withColumn(
        "published_month", to_year_month("published")
    )
