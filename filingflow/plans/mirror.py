"""The mirror: an incrementally updated copy of all filing archives in year and month folders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.operators.index import get_feed_rejects, get_item_rejects
from filingflow.operators.mirror import (
    ENCLOSURE,
    Downloads,
    build_archive_targets,
    choose_sources,
    get_path_rejects,
    route_items,
    with_archive_payloads,
)
from filingflow.operators.rejects import REJECT_SCHEMA, filter_valid, union_rejects
from filingflow.plans.download import (
    HOST_POLICY,
    download_filings,
    landed_downloads,
    mirror_urls,
)
from filingflow.sources.feeds import parse_feed_items
from filingflow.sources.fetch import FetchPolicy
from filingflow.sources.months import Months, month_range
from filingflow.storage.mirror_folder import is_safe_path, write_mirror
from filingflow.storage.paths import ManagedFolder, SharedPath
from filingflow.storage.scratch import materialize, materialize_partitioned
from filingflow.storage.stored_table import StoredTable

MANIFEST_SCHEMA = (
    "target_path string, feed_id bigint, filing_id string, route string, size_bytes bigint, "
    "sha256 string, feed_year int"
)

# Enables partition pruning: copying, packing and reporting each read a different subset of the
# plan's paths, and a rerun reads only a few.
_PLAN_PARTITION_COLUMNS = ["was_held", "route", "reason"]


class Mirror:
    """The ``archives`` folder and the ``manifest`` and ``rejects`` tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.folder = f"{path}/archives"
        self.manifest = StoredTable(
            spark, f"{path}/manifest", MANIFEST_SCHEMA, ["feed_year"], ["target_path"]
        )
        self.rejects = StoredTable(spark, f"{path}/rejects", REJECT_SCHEMA, ["stage"])

    def held(self, untracked_paths: DataFrame | None = None) -> DataFrame:
        """Return each ``target_path`` in the manifest or in ``untracked_paths``."""
        paths = self.manifest.read().select("target_path")
        if untracked_paths is None:
            return paths
        return paths.union(untracked_paths.select("target_path")).distinct()


@dataclass(frozen=True)
class MirrorRun:
    """Result of a mirror run: input ``items``, the per-path ``plan`` and the ``stored`` files."""

    items: DataFrame
    plan: DataFrame
    stored: DataFrame

    def rejects(self) -> DataFrame:
        """Return rejects for items with no target path and paths still missing from the mirror."""
        missing_paths = self.plan.filter(~F.col("was_held"))
        return union_rejects(
            get_item_rejects(route_items(self.items)), get_path_rejects(missing_paths)
        )

    def outcomes(self) -> DataFrame:
        """Return each path's status: ``present``, ``downloaded``, ``packed`` or ``failed``.

        Downloads include their size and checksum, which can be verified against the host.
        """
        is_enclosure = F.col("route") == ENCLOSURE
        status = (
            F.when(F.col("was_held"), "present")
            .when(F.isnotnull("reason"), "failed")
            .when(is_enclosure, "downloaded")
            .otherwise("packed")
        )
        downloaded = self.stored.filter(is_enclosure).select(
            "target_path", "size_bytes", "sha256"
        )
        statuses = self.plan.select("target_path", status.alias("status"))
        return statuses.join(downloaded, "target_path", "left")


def mirror_filings(
    items: DataFrame,
    downloads: Downloads,
    mirror: Mirror,
    also_held: DataFrame | None = None,
    plan_path: str | None = None,
) -> MirrorRun:
    """Write each item's archive if its path is not yet mirrored, and record it in the manifest.

    ``also_held`` lists paths that are in the folder but not in the manifest, such as those written
    by a legacy tool. The plan is saved to ``plan_path`` or to scratch space. ``items`` is read more
    than once, so pass it cached or materialized. If a run is interrupted between writing files and
    updating the manifest, the next run recovers by recording the existing files.
    """
    existing_paths = mirror.held(also_held)
    plan = materialize_partitioned(
        choose_sources(build_archive_targets(route_items(items)), downloads)
        .join(existing_paths.withColumn("was_held", F.lit(True)), "target_path", "left")
        .fillna({"was_held": False})
        .withColumn(
            "reason",
            F.when(is_safe_path("target_path"), F.col("reason")).otherwise(
                "unsafe_path"
            ),
        ),
        _PLAN_PARTITION_COLUMNS,
        plan_path,
    )
    archives = with_archive_payloads(
        filter_valid(plan).filter(~F.col("was_held")), downloads
    )
    with ManagedFolder(items.sparkSession, mirror.path, "staging") as staging:
        stored = mirror.manifest.append(write_mirror(archives, mirror.folder, staging))
    return MirrorRun(items, plan, stored)


def mirror_months(
    feeds: DataFrame,
    downloads: Downloads | Callable[[DataFrame], Downloads],
    mirror: Mirror,
    months: Months = Months.single(),
    also_held: DataFrame | None = None,
) -> MirrorRun:
    """Sync the mirror for ``months`` and overwrite ``mirror.rejects`` with this run's rejects.

    ``downloads`` is either the landed tables or a callable that downloads the given items' files.
    """
    spark = feeds.sparkSession
    for year, month in months:
        SharedPath(spark, f"{mirror.folder}/{year:04d}/{month:02d}").make_folder()
    selected_feeds = feeds.filter(months.covers())
    items = materialize(parse_feed_items(selected_feeds).drop("raw_xml"))
    resolved_downloads = (
        downloads if isinstance(downloads, Downloads) else downloads(items)
    )
    run = mirror_filings(items, resolved_downloads, mirror, also_held)
    feed_rejects = get_feed_rejects(selected_feeds, month_range(spark, months))
    mirror.rejects.overwrite(union_rejects(feed_rejects, run.rejects()))
    return run


def mirror_from_host(
    feeds: DataFrame,
    landing_path: str,
    mirror: Mirror,
    months: Months = Months.single(),
    policy: FetchPolicy = HOST_POLICY,
    also_held: DataFrame | None = None,
) -> MirrorRun:
    """Run ``mirror_months``, downloading only files not yet in the mirror or ``landing_path``."""

    def download_missing(items: DataFrame) -> Downloads:
        download_filings(
            mirror_urls(items, mirror.held(also_held)), landing_path, policy
        )
        return landed_downloads(feeds.sparkSession, landing_path)

    return mirror_months(feeds, download_missing, mirror, months, also_held)
