"""The main job: export the filing index and all custom facts from feeds and archives to CSV.

An export writes ``<output>/index``, ``<output>/facts`` and, as Parquet, ``<output>/rejects``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.operators.facts import (
    find_missing_archives,
    fact_rejects,
    explode_facts_by_listing,
    group_listings_by_archive,
    validate_archive_facts,
)
from filingflow.operators.index import (
    build_filing_index,
    extract_index_fields,
    get_item_rejects,
    flag_items_without_archive,
)
from filingflow.plans.extracts import save_rejects
from filingflow.sources.feeds import parse_feed_items
from filingflow.sources.months import Months
from filingflow.storage.csv_files import (
    read_facts,
    read_index,
    write_facts,
    write_index,
)
from filingflow.storage.paths import SharedPath
from filingflow.storage.scratch import cached


def export_index(feeds: DataFrame, months: Months, output: str) -> DataFrame:
    """Write the filing index for the given months and return it as read back from CSV."""
    _require_new_output(feeds, output)
    with cached(
        extract_index_fields(parse_feed_items(feeds.filter(months.covers())))
    ) as fields:
        write_index(build_filing_index(fields), f"{output}/index")
        save_rejects(output, get_item_rejects(fields))
    return read_index(feeds.sparkSession, f"{output}/index")


def export_facts(
    feeds: DataFrame,
    archives: DataFrame,
    months: Months,
    output: str,
    forgiving: bool = False,
) -> DataFrame:
    """Write the index and the facts of every indexed filing, and return the facts as read back.

    Malformed instances are rejected unless ``forgiving`` is set, which recovers their intact facts.
    """
    _require_new_output(feeds, output)
    with cached(
        extract_index_fields(parse_feed_items(feeds.filter(months.covers())))
    ) as fields:
        index = build_filing_index(fields)
        write_index(index, f"{output}/index")
        with (
            cached(group_listings_by_archive(index)) as archive_listings,
            cached(
                validate_archive_facts(archive_listings, archives, forgiving=forgiving)
            ) as validated,
        ):
            write_facts(explode_facts_by_listing(validated), f"{output}/facts")
            is_first_lane = F.col("lane") == 0
            save_rejects(
                output,
                get_item_rejects(flag_items_without_archive(fields)),
                find_missing_archives(archive_listings.filter(is_first_lane), archives),
                fact_rejects(validated.filter(is_first_lane)),
            )
    return read_facts(feeds.sparkSession, f"{output}/facts")


def _require_new_output(feeds: DataFrame, output: str) -> None:
    """Fail fast if the output folder exists, rather than partway through the writes."""
    if SharedPath(feeds.sparkSession, output).exists():
        raise FileExistsError(f"the output folder {output} exists")
