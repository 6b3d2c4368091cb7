"""The fact store: all prefixed facts of every filing, unscaled and partitioned by listing month."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.operators.facts import fact_rejects, typed_facts, validate_archive_facts
from filingflow.operators.index import ITEM, item_key, flag_items_without_archive
from filingflow.operators.keyed import first_per_key
from filingflow.operators.rejects import (
    REJECT_SCHEMA,
    filter_valid,
    union_rejects,
    get_rejects,
)
from filingflow.sources.months import (
    MONTH_COLUMNS,
    Month,
    Months,
    in_months,
    get_landed_months,
)
from filingflow.storage.scratch import cached, materialize
from filingflow.storage.stored_table import StoredTable

logger = logging.getLogger(__name__)

FACT_SCHEMA = (
    "url string, fact_no int, cik string, feed_year int, feed_month int, concept string, "
    "context_start date, context_end date, unit_ref string, decimals string, "
    "value_exact decimal(38,10), value_text string, recovered boolean"
)

_FILER_AND_MONTH = ["cik", *MONTH_COLUMNS]


class FactStore:
    """The ``facts`` and ``rejects`` tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.facts = StoredTable(
            spark, f"{path}/facts", FACT_SCHEMA, MONTH_COLUMNS, ["url", "fact_no"]
        )
        reject_schema = f"{REJECT_SCHEMA}, cik string, feed_year int, feed_month int"
        self.rejects = StoredTable(
            spark, f"{path}/rejects", reject_schema, MONTH_COLUMNS
        )

    def load(
        self,
        fields: DataFrame,
        archives: DataFrame,
        months: Months,
        reload: bool = False,
        months_per_step: int | None = None,
        forgiving: bool = False,
    ) -> list[Month]:
        """Load ``months`` incrementally, or in full with ``reload``, and return the months loaded.

        ``fields`` must be the ``extract_index_fields`` output for all landed feeds, because an
        archive belongs to the first month that lists it. The store keeps a checksum of each month's
        source items and archives. A month is loaded if it is missing, or if late-arriving feeds or
        archives have changed its checksum. Stale months are replaced in the first step, even
        outside ``months``, so an archive that moves to an earlier month is never duplicated.

        An interruption loses at most the current step, and each step reads only the files that
        contain its archives. Malformed instances are rejected unless ``forgiving`` is set, which
        recovers their intact facts.
        """
        work_list = materialize(_build_work_list(fields, archives))
        checksums = self.facts.checksums(
            work_list, [*months, *get_landed_months(fields)]
        )
        stale_months = self.facts.outdated(checksums)
        pending_months = list(months) if reload else self.facts.missing(months)
        other_months = [month for month in pending_months if month not in stale_months]
        step_size = months_per_step or len(other_months) or 1
        steps = [stale_months + other_months[:step_size]]
        steps += [
            other_months[start : start + step_size]
            for start in range(step_size, len(other_months), step_size)
        ]
        for step in filter(None, steps):
            step_checksums = {month: checksums[month] for month in step}
            self._load_step(
                work_list.filter(in_months(step)), archives, step_checksums, forgiving
            )
            logger.info("loaded %d months, up to %d-%02d", len(step), *max(step))
        return sorted(stale_months + other_months)

    def repair(self, archives: DataFrame) -> None:
        """Reparse the archives that were rejected as malformed, and append their intact facts.

        Those facts are marked ``recovered``. The archive-level reject is replaced by rejects for
        facts that lack a context or an end tag; it remains if nothing could be recovered. No other
        archive is parsed, and repeating or resuming a repair does not create duplicates.
        """
        stored_rejects = self.rejects.read()
        is_malformed = (F.col("stage") == "archive") & (F.col("reason") == "bad_xml")
        archive_keys = materialize(
            _get_archive_keys(stored_rejects.filter(is_malformed))
        )
        months = [
            tuple(month)
            for month in archive_keys.select(MONTH_COLUMNS).distinct().collect()
        ]
        if not months:
            return
        repaired_urls = (
            self.facts.read()
            .filter(in_months(months) & F.col("recovered"))
            .select("url")
        )
        with cached(
            _validate_archives(archive_keys, archives, forgiving=True)
        ) as validated:
            self.facts.append(
                _to_stored_facts(validated).join(
                    repaired_urls.distinct(), "url", "left_anti"
                )
            )
            reparsed_keys = validated.select(
                F.col("url").alias("record_key")
            ).distinct()
            retained_rejects = stored_rejects.filter(in_months(months)).join(
                reparsed_keys, "record_key", "left_anti"
            )
            rejects = union_rejects(
                retained_rejects, fact_rejects(validated, keep=_FILER_AND_MONTH)
            )
            self.rejects.replace(rejects, months)

    def _load_step(
        self,
        work_list: DataFrame,
        archives: DataFrame,
        checksums: dict[Month, str],
        forgiving: bool,
    ) -> None:
        with cached(
            _validate_archives(
                _get_archive_keys(filter_valid(work_list)), archives, forgiving
            )
        ) as validated:
            input_rejects = work_list.filter(F.isnotnull("reason")).drop("fetched_at")
            rejects = union_rejects(
                input_rejects, fact_rejects(validated, keep=_FILER_AND_MONTH)
            )
            self.rejects.replace(rejects, checksums)
            # Write facts last, since a month counts as loaded once its facts are committed.
            self.facts.replace(_to_stored_facts(validated), checksums)


def _build_work_list(fields: DataFrame, archives: DataFrame) -> DataFrame:
    """List each month's archives and invalid items. Rows with a ``reason`` are rejects."""
    items = flag_items_without_archive(fields)
    listed_urls = filter_valid(items).select(
        F.col("guid").alias("url"), *_FILER_AND_MONTH, *ITEM
    )
    archive_records = (
        first_per_key(listed_urls, ["url"], [*MONTH_COLUMNS, *ITEM])
        .join(archives.select("url", "fetched_at"), "url", "left")
        .select(
            F.lit("archive").alias("stage"),
            F.col("url").alias("record_key"),
            F.when(F.isnull("fetched_at"), "fetch_failed").alias("reason"),
            *_FILER_AND_MONTH,
            "fetched_at",
        )
    )
    item_rejects = get_rejects(items, "item", item_key(), _FILER_AND_MONTH)
    return archive_records.unionByName(item_rejects, allowMissingColumns=True)


def _get_archive_keys(records: DataFrame) -> DataFrame:
    return records.select(F.col("record_key").alias("url"), *_FILER_AND_MONTH)


def _validate_archives(
    archive_keys: DataFrame, archives: DataFrame, forgiving: bool
) -> DataFrame:
    return validate_archive_facts(
        archive_keys, archives, exclude=(), headers=False, forgiving=forgiving
    )


def _to_stored_facts(validated: DataFrame) -> DataFrame:
    return typed_facts(validated).withColumnRenamed("elem_name", "concept")
