"""The stored table of each company's most recently reported amounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filingflow.functions.dates import to_year_month
from filingflow.operators.amounts import to_latest_amounts_schema, combine_latest
from filingflow.storage.stored_table import RANGE_COLUMN, StoredTable

LATEST_SCHEMA = (
    "cik string, concept string, unit string, period_end date, span_days int, "
    "amount decimal(38,6), filing_id string, filed date, first_filed date, period_month int"
)

# Merge key. Partition and sort columns come first so that the merge and the write share one sort.
_KEY = ["period_month", "concept", "cik", "unit", "period_end", "span_days"]


class LatestAmountsTable:
    """A table at ``path``, partitioned by the month in which each period ends."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, LATEST_SCHEMA, ["period_month"], ["concept", "cik"]
        )

    def read(self) -> DataFrame:
        """Return one row per company, concept, unit and period."""
        return self.table.read().drop("period_month")

    def merge(self, reports: DataFrame) -> None:
        """Upsert a batch of reported amounts, rewriting only the month partitions that change.

        A late-arriving filing never overwrites a newer one, and the merge is idempotent.
        """
        updates = to_latest_amounts_schema(reports).withColumn(
            "period_month", to_year_month("period_end")
        )
        self.table.merge(
            updates, partial(combine_latest, key=[*_KEY, RANGE_COLUMN]), in_ranges=True
        )
