"""Stream feeds, listings and archives into the mirror, the catalog and the fact table.

These jobs use no watermark, because it would drop months that are backfilled much later.
Their only state is their stored tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingflow.functions.dates import to_utc_date
from filingflow.operators.facts import fact_rejects, validate_facts, typed_facts
from filingflow.operators.headers import with_headers
from filingflow.operators.mirror import Downloads
from filingflow.operators.rejects import REJECT_SCHEMA
from filingflow.plans.catalog import Catalog, upsert_catalog
from filingflow.plans.mirror import Mirror, mirror_filings
from filingflow.sources.feeds import parse_feed_items
from filingflow.sources.instances import shred_archives
from filingflow.sources.rowwise import get_task_count
from filingflow.storage.scratch import cached, create_work_folder
from filingflow.storage.stored_table import StoredTable
from filingflow.streaming.running import start

CUSTOM_FACT_SCHEMA = (
    "url string, fact_no int, company_name string, doc_type string, fiscal_year int, xbrl string, "
    "period_date date, value double, value_text string, value_exact decimal(38,10), "
    "landed_year int"
)


class CustomFactTable:
    """The ``facts`` and ``rejects`` tables under ``path`` that ``stream_facts`` appends to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.facts = StoredTable(
            spark, f"{path}/facts", CUSTOM_FACT_SCHEMA, ["landed_year"]
        )
        self.rejects = StoredTable(spark, f"{path}/rejects", REJECT_SCHEMA, ["stage"])


def stream_new_filings(
    feeds: DataFrame,
    downloads_for: Callable[[DataFrame], Downloads],
    mirror: Mirror,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Mirror each filing once, retrying failed paths the next time they are listed.

    ``downloads_for`` receives each batch's items and either fetches their files or returns landed tables.
    """

    def write_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df) as items, create_work_folder(
            batch_df.sparkSession, "batch"
        ) as work_dir:
            mirror_run = mirror_filings(
                items, downloads_for(items), mirror, plan_path=f"{work_dir}/plan"
            )
            mirror.rejects.append(mirror_run.rejects(), token)

    repartitioned_feeds = feeds.repartition(
        get_task_count(feeds.sparkSession), "feed_id"
    )
    return start(
        parse_feed_items(repartitioned_feeds).drop("raw_xml"),
        write_batch,
        checkpoint,
        every,
    )


def stream_catalog(
    listings: DataFrame,
    catalog: Catalog,
    checkpoint: str,
    every: str | None = None,
    retained_versions: int = 100,
) -> StreamingQuery:
    """Idempotently upsert each batch of listings into the catalog.

    Data written by this run is deleted once none of the last ``retained_versions`` versions uses it.
    """

    def write_batch(batch_df: DataFrame, _: str) -> None:
        upsert_catalog(batch_df, catalog)
        catalog.entries.expire(retained_versions)

    return start(listings, write_batch, checkpoint, every)


def stream_facts(
    archives: DataFrame,
    table: CustomFactTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each archive's custom facts exactly once, quarantining invalid archives and facts."""
    landed_year = F.year(to_utc_date("fetched_at")).alias("landed_year")
    raw_facts = shred_archives(archives.select("url", landed_year, "payload"))

    def write_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df) as validated_facts:
            table.facts.append(typed_facts(validated_facts), token)
            table.rejects.append(fact_rejects(validated_facts), token)

    return start(
        validate_facts(with_headers(raw_facts)), write_batch, checkpoint, every
    )
