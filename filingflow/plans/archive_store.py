"""Landed archives, partitioned by feed month so that each month can be read independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.sources.landed import with_payloads
from filingflow.sources.months import MONTH_COLUMNS, Month, Months, in_months
from filingflow.sources.tables import SCHEMAS
from filingflow.storage.scratch import materialize
from filingflow.storage.stored_table import StoredTable

# Sentinel partition for archives that no feed item references.
UNLISTED_PARTITION = (0, 0)


class ArchiveStore:
    """A table at ``path`` with one row per archive and month in which it is listed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['archives']}, feed_year int, feed_month int"
        self.table = StoredTable(spark, path, schema, MONTH_COLUMNS, ["url"])

    def read(self, months: Months | None = None) -> DataFrame:
        """Read the given months, or all rows by default. Unlisted archives have a null month."""
        df = self.table.read()
        if months:
            return df.filter(months.covers())
        return df.withColumns(
            {name: F.nullif(name, F.lit(0)) for name in MONTH_COLUMNS}
        )

    def load(
        self, items: DataFrame, archives: DataFrame, reload: Months | None = None
    ) -> list[Month]:
        """Write the months with new or changed archives, plus any months in ``reload``.

        An item references its ``guid`` and all its enclosures. ``items`` must cover all landed
        feeds. Returns the months written, in a single commit; no other month is read or modified.
        """
        urls = F.explode(F.array_append("enclosure_urls", F.col("guid"))).alias("url")
        listed_urls = items.select(*MONTH_COLUMNS, urls).distinct()
        archive_months = materialize(
            archives.select("url", "fetched_at")
            .join(listed_urls, "url", "left")
            .fillna(0, MONTH_COLUMNS)
        )
        reload_months = list(reload or ())
        checksums = self.table.checksums(
            archive_months, [UNLISTED_PARTITION, *reload_months]
        )
        pending_months = sorted(
            {
                *self.table.missing(checksums),
                *self.table.outdated(checksums),
                *reload_months,
            }
        )
        if pending_months:
            df = with_payloads(
                archive_months.filter(in_months(pending_months)), archives
            )
            self.table.replace(
                df, {month: checksums[month] for month in pending_months}
            )
        return pending_months
