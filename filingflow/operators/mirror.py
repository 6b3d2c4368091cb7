"""Mirror planning: resolve the target path and payload source of each filing's archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions.urls import basename, stem
from filingflow.operators.index import ITEM
from filingflow.operators.keyed import attach, first_per_key
from filingflow.operators.rejects import filter_valid, get_rejects
from filingflow.sources.archives import pack_archives
from filingflow.sources.landed import with_payloads
from filingflow.sources.months import MONTH_COLUMNS

ENCLOSURE = "enclosure"
LOOSE = "loose"

# File extensions to include when packing a loose filing, and the suffix of the resulting ZIP.
PACKED_FILES = r"\.(xml|xsd)\z"
PACKED_SUFFIX = "-xbrl.zip"


@dataclass(frozen=True)
class Downloads:
    """The two landing tables of downloads from the host, each with one ``payload`` per ``url``."""

    archives: DataFrame
    single_files: DataFrame

    def urls(self) -> DataFrame:
        """Return each landed ``url``, plus its ``route`` unless both routes share one table."""
        if self.archives is self.single_files:
            return self.archives.select("url")
        enclosures = self.archives.select(F.lit(ENCLOSURE).alias("route"), "url")
        return enclosures.union(self.single_files.select(F.lit(LOOSE), "url"))


def route_items(items: DataFrame) -> DataFrame:
    """Route each item as ``enclosure``, with its first enclosure as ``source_url``, or ``loose``.

    Items that are malformed or missing a field needed for the target path get a reject ``reason``.
    """
    source_url = F.get("enclosure_urls", 0)
    is_missing_field = (
        F.col("cik").isNull() | F.coalesce(source_url, "item_link").isNull()
    )
    return items.withColumns(
        {
            "source_url": source_url,
            "route": F.when(source_url.isNotNull(), ENCLOSURE).otherwise(LOOSE),
            "reason": F.when(~F.col("well_formed"), "bad_xml").when(
                is_missing_field, "missing_field"
            ),
        }
    )


def build_archive_targets(routed_items: DataFrame) -> DataFrame:
    """Build each valid item's ``target_path`` and the ordered ``urls`` its archive requires."""
    is_loose = F.col("route") == LOOSE
    packed_name = F.concat(stem("item_link"), F.lit(PACKED_SUFFIX))
    file_name = F.when(is_loose, packed_name).otherwise(basename("source_url"))
    packed_urls = F.filter("file_urls", lambda url: url.rlike(PACKED_FILES))
    return filter_valid(routed_items).select(
        *ITEM,
        *MONTH_COLUMNS,
        "filing_id",
        "cik",
        "route",
        "source_url",
        F.format_string("%04d/%02d/%s-%s", *MONTH_COLUMNS, "cik", file_name).alias(
            "target_path"
        ),
        F.when(is_loose, packed_urls).otherwise(F.array("source_url")).alias("urls"),
    )


def build_loose_targets(items: DataFrame) -> DataFrame:
    """Build archive targets for the items that have no enclosure."""
    return build_archive_targets(route_items(items)).filter(F.col("route") == LOOSE)


def get_pending_archives(targets: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first item for each target path that is not already in ``existing``."""
    deduplicated = first_per_key(targets, ["target_path"], ITEM)
    return deduplicated.join(existing.select("target_path"), "target_path", "left_anti")


def with_pending_flag(targets: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a ``pending`` flag that is true for the targets returned by ``get_pending_archives``."""
    pending = get_pending_archives(targets.select("target_path", *ITEM), existing)
    flags = pending.select(*ITEM, F.lit(True).alias("pending"))
    return targets.join(flags, ITEM, "left").fillna({"pending": False})


def explode_loose_files(targets: DataFrame) -> DataFrame:
    """Explode loose targets to one row per file, or one row with a null ``url`` if it has none."""
    return (
        targets.filter(F.col("route") == LOOSE)
        .select("*", F.posexplode_outer("urls").alias("member_pos", "url"))
        .withColumn("member_name", basename("url"))
        .drop("urls")
    )


def choose_sources(
    targets: DataFrame, downloads: Downloads, per: str = "target_path"
) -> DataFrame:
    """Select the first item in each ``per`` group whose URLs have all landed. Reads no payloads.

    If no item qualifies, fall back to the group's first item, with its failure ``reason``.
    """
    landed_urls = downloads.urls()
    reason = F.when(F.col("route") == LOOSE, "incomplete_archive").otherwise(
        "fetch_failed"
    )
    failures = (
        targets.select(*ITEM, "route", F.explode("urls").alias("url"))
        .join(landed_urls, landed_urls.columns, "left_anti")
        .select(*ITEM, reason.alias("reason"))
        .distinct()
    )
    validated = targets.join(failures, ITEM, "left").withColumn(
        "fails", F.isnotnull("reason")
    )
    return first_per_key(validated, [per], ["fails", *ITEM]).drop("fails")


def get_path_rejects(validated: DataFrame) -> DataFrame:
    """Return the rows that have a ``reason`` as reject records keyed by target path."""
    return get_rejects(validated, "mirror", F.col("target_path"))


def with_archive_payloads(sources: DataFrame, downloads: Downloads) -> DataFrame:
    """Add a ``payload`` to each valid source: the unchanged enclosure, or a new ZIP if loose.

    Only the landed files containing those payloads are read. ``sources`` should be materialized.
    """
    enclosures = sources.filter(F.col("route") == ENCLOSURE).withColumn(
        "url", F.col("source_url")
    )
    enclosure_archives = with_payloads(
        enclosures.drop("urls"), downloads.archives
    ).drop("url")
    return enclosure_archives.unionByName(build_loose_archives(sources, downloads))


def build_loose_archives(sources: DataFrame, downloads: Downloads) -> DataFrame:
    """Pack the files of each loose target in ``sources`` into a new ZIP ``payload``."""
    files = explode_loose_files(sources)
    file_payloads = with_payloads(files.dropna(subset=["url"]), downloads.single_files)
    empty_targets = files.filter(F.col("url").isNull())
    return pack_archives(
        file_payloads.unionByName(empty_targets, allowMissingColumns=True).drop("url")
    )


def audit_mirror(
    targets: DataFrame, archives: DataFrame, files: DataFrame
) -> DataFrame:
    """Reconcile a listing of the mirror's ``files`` with the feeds and the landed archives.

    Each path gets a status: ``orphan`` (no item references it), ``missing``, ``wrong_size``,
    ``unchecked`` (expected size unknown) or ``ok``.
    """
    expected_sizes = archives.select(
        F.col("url").alias("source_url"),
        F.length("payload").cast("long").alias("expected_bytes"),
    )
    deduplicated = first_per_key(
        targets.select("target_path", "source_url", *ITEM), ["target_path"], ITEM
    )
    expected_files = attach(deduplicated, expected_sizes, ["source_url"], "left")
    stored_bytes = F.col("stored_bytes")
    expected_bytes = F.col("expected_bytes")
    status = (
        F.when(F.col("feed_id").isNull(), "orphan")
        .when(stored_bytes.isNull(), "missing")
        .when(expected_bytes.isNull(), "unchecked")
        .when(expected_bytes != stored_bytes, "wrong_size")
        .otherwise("ok")
    )
    stored_files = files.select(
        "target_path", F.col("size_bytes").alias("stored_bytes")
    )
    return expected_files.join(stored_files, "target_path", "full").select(
        "target_path", status.alias("status"), stored_bytes, expected_bytes
    )
