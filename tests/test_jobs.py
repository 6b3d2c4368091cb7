"""What the batch jobs write, and how they behave when stopped or run again."""

from __future__ import annotations

import os
import zipfile
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from filingflow.operators.calculations import check_totals
from filingflow.operators.index import extract_index_fields
from filingflow.operators.mirror import Downloads
from filingflow.plans import extracts
from filingflow.plans.archive_store import UNLISTED_PARTITION, ArchiveStore
from filingflow.plans.catalog import Catalog, rebuild_catalog, upsert_catalog
from filingflow.plans.export import export_facts, export_index
from filingflow.plans.fact_store import FactStore
from filingflow.plans.latest_amounts import LATEST_SCHEMA, LatestAmountsTable
from filingflow.plans.mirror import Mirror, mirror_months
from filingflow.plans.row_tables import build_row_tables
from filingflow.queries.archives import archive_amounts
from filingflow.queries.inputs import Inputs
from filingflow.sources.feeds import parse_feed_items
from filingflow.sources.months import Months
from filingflow.storage.mirror_folder import find_in_mirror
from tests.brute_force import BruteForce, read_instance
from tests.builders import (
    HOST,
    archive,
    archive_url,
    fact,
    feed,
    make_df,
    instance,
    item,
    linkbase,
    listing,
    make_download_row,
    table,
    build_zip,
)
from tests.comparing import rows

JANUARY = Months.single(2018, 1)
FIRST_QUARTER = Months((2018, 1), (2018, 3))


class SimulatedJobFailure(Exception):
    """Stands for a job that is killed."""


def stop(*arguments):
    raise SimulatedJobFailure


def read_rejects(spark, output):
    return rows(spark.read.parquet(f"{output}/rejects"))


def get_file_mtimes(folder):
    found = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in found}


@pytest.fixture
def feeds(spark):
    loose = item(3, files=["b.xsd", "b.htm", "b.xml"])
    january = [item(1), item(2), loose, item(4, cikNumber=None)]
    february = [item(1), item(5), item(6, files=["absent.xml"])]
    return table(spark, "feeds", [feed(1, *january), feed(2, *february, month=2)])


@pytest.fixture
def downloads(spark):
    first = archive(
        1,
        fact("dei:DocumentType", "10-K"),
        fact("dei:EntityRegistrantName", "Acme, Inc."),
        fact("dei:AmendmentFlag", "false"),
        fact("acme:Backlog", "1234000", "END", unitRef="usd", decimals="-3"),
        fact("acme:Lost", context="fy"),
    )
    archives = [
        first,
        make_download_row(archive_url(2), b"no ZIP"),
        archive(5, fact("acme:Status", "Stable")),
    ]
    files = {
        "b.xsd": b"<schema/>",
        "b.xml": instance(fact("bolt:Sales", "7", unitRef="USD")),
    }
    single_files = [
        make_download_row(f"{HOST}/{name}", content) for name, content in files.items()
    ]
    return Downloads(
        table(spark, "archives", archives), table(spark, "single_files", single_files)
    )


def test_export_writes_headerless_csv_and_rejects(spark, feeds, downloads, tmp_path):
    output = tmp_path / "delivery"
    export_facts(feeds, downloads.archives, JANUARY, str(output))

    def lines(name):
        return sorted(
            "".join(p.read_text() for p in output.glob(f"{name}/*.csv")).splitlines()
        )

    assert lines("facts") == [
        'false,"Acme, Inc.",10-K,,2017-12-31,,,1234.0,acme:backlog'
    ]
    assert lines("index") == [
        f"ACME & SONS,10-K,2018-01-31,0000000007,2017-12-31,{url}"
        for url in ("", archive_url(1), archive_url(2))
    ]
    assert read_rejects(spark, output) == [
        ("archive", archive_url(2), "bad_zip"),
        ("fact", f"{archive_url(1)}#4", "no_context"),
        ("item", "1:2", "no_archive_url"),
        ("item", "1:3", "missing_field"),
    ]


def test_export_refuses_an_existing_folder(feeds, downloads, tmp_path):
    with pytest.raises(FileExistsError):
        export_index(feeds, JANUARY, str(tmp_path))
    with pytest.raises(FileExistsError):
        export_facts(feeds, downloads.archives, JANUARY, str(tmp_path))
    assert get_file_mtimes(tmp_path) == {}


def test_fact_store_resumes_and_reloads_without_doubling(
    spark, feeds, downloads, tmp_path
):
    inputs = extract_index_fields(parse_feed_items(feeds)), downloads.archives
    interrupted = FactStore(spark, str(tmp_path))
    assert interrupted.load(*inputs, JANUARY) == [(2018, 1)]
    interrupted.facts.replace = stop
    with pytest.raises(SimulatedJobFailure):
        interrupted.load(*inputs, FIRST_QUARTER)

    store = FactStore(spark, str(tmp_path))
    january_files = set(store.facts.read().inputFiles())
    assert store.load(*inputs, FIRST_QUARTER, months_per_step=1) == [
        (2018, 2),
        (2018, 3),
    ]
    assert store.load(*inputs, FIRST_QUARTER) == []
    assert store.load(*inputs, Months.single(2018, 2), reload=True) == [(2018, 2)]

    assert january_files < set(store.facts.read().inputFiles())
    counts = store.facts.read().groupBy("url", "feed_month").count()
    assert rows(counts) == [(archive_url(1), 1, 4), (archive_url(5), 2, 1)]
    assert rows(store.rejects.read(), "feed_month", "reason") == [
        (1, "bad_zip"),
        (1, "missing_field"),
        (1, "no_archive_url"),
        (1, "no_context"),
        (2, "no_archive_url"),
    ]


def test_fact_store_follows_late_feeds_and_archives(spark, tmp_path):
    punctual = [feed(1, item(1), item(2), month=2), feed(2, item(4), month=3)]
    with_january = [*punctual, feed(3, item(1), item(3), item(4))]
    landed = [archive(number, fact("acme:A")) for number in (1, 2, 4, 3)]
    store = FactStore(spark, str(tmp_path))

    def load(feeds, archives, months):
        fields = extract_index_fields(parse_feed_items(table(spark, "feeds", feeds)))
        return store.load(fields, table(spark, "archives", archives), months)

    assert len(load(punctual, landed[:3], FIRST_QUARTER)) == 3
    assert load(with_january, landed[:3], JANUARY) == list(FIRST_QUARTER)
    assert rows(store.rejects.read(), "record_key", "reason") == [
        (archive_url(3), "fetch_failed")
    ]
    assert load(with_january, landed, FIRST_QUARTER) == [(2018, 1)]
    owners = [(archive_url(number), 2 if number == 2 else 1) for number in (1, 2, 3, 4)]
    assert rows(store.facts.read(), "url", "feed_month") == owners
    assert rows(store.rejects.read()) == []


@pytest.fixture
def with_damage(spark):
    """A feed and its archives, two of them with deliberately damaged instances."""
    whole = instance(
        fact("acme:Whole"), fact("acme:Lost", context="no"), fact("acme:Cut", "987")
    )
    cut = whole[: whole.index(b"87")]
    damaged = [
        make_download_row(archive_url(n), build_zip(("a.xml", text)))
        for n, text in ((2, cut), (3, b"<"))
    ]
    archives = table(spark, "archives", [archive(1, fact("acme:Sound")), *damaged])
    return table(spark, "feeds", [feed(1, *map(item, (1, 2, 3, 4)))]), archives


def test_a_stopped_and_repeated_repair_equals_a_forgiving_load(
    spark, with_damage, tmp_path
):
    fields = extract_index_fields(parse_feed_items(with_damage[0]))
    archives = with_damage[1]
    interrupted, store, forgiving = (
        FactStore(spark, str(tmp_path / name)) for name in "aab"
    )
    interrupted.load(fields, archives, JANUARY)
    sound_files = set(store.facts.read().inputFiles())
    interrupted.rejects.replace = stop
    with pytest.raises(SimulatedJobFailure):
        interrupted.repair(archives)
    store.repair(archives)
    store.repair(archives)

    assert sound_files < set(store.facts.read().inputFiles())
    facts = rows(store.facts.read(), "concept", "recovered")
    assert facts == [("acme:Sound", False), ("acme:Whole", True)]
    assert rows(store.rejects.read(), "record_key", "reason") == [
        (f"{archive_url(2)}#1", "no_context"),
        (f"{archive_url(2)}#2", "unclosed"),
        (archive_url(3), "bad_xml"),
        (archive_url(4), "fetch_failed"),
    ]
    forgiving.load(fields, archives, JANUARY, forgiving=True)
    assert rows(forgiving.facts.read()) == rows(store.facts.read())
    assert rows(forgiving.rejects.read()) == rows(store.rejects.read())


def test_a_forgiving_export_adds_the_facts_that_are_whole(with_damage, tmp_path):
    facts = export_facts(
        *with_damage, JANUARY, str(tmp_path / "delivery"), forgiving=True
    )
    assert rows(facts, "xbrl") == [("acme:sound",), ("acme:whole",)]


def test_an_archive_with_very_many_listings_is_rejected_once(
    spark, downloads, tmp_path
):
    feeds = table(spark, "feeds", [feed(1, *[item(1), item(2), item(9)] * 250)])
    assert (
        export_facts(feeds, downloads.archives, JANUARY, str(tmp_path / "out")).count()
        == 250
    )
    reasons = [reason for *_, reason in read_rejects(spark, tmp_path / "out")]
    assert reasons == ["bad_zip", "fetch_failed", "no_context"]


def test_shelved_archives_move_when_a_late_feed_lands(
    spark, feeds, downloads, tmp_path
):
    store = ArchiveStore(spark, str(tmp_path))
    items = parse_feed_items(feeds)
    assert store.load(items.filter(JANUARY.covers()), downloads.archives) == [
        UNLISTED_PARTITION,
        (2018, 1),
    ]
    assert rows(store.read().filter("feed_month IS NULL"), "url") == [(archive_url(5),)]
    january_files = {
        name for name in store.read().inputFiles() if "feed_month=1" in name
    }

    assert store.load(items, downloads.archives) == [UNLISTED_PARTITION, (2018, 2)]
    assert store.load(items, downloads.archives, reload=Months.single(2018, 2)) == [
        (2018, 2)
    ]
    assert january_files < set(store.read().inputFiles())
    assert rows(store.read().groupBy("feed_month").count()) == [(1, 2), (2, 2)]
    for path in tmp_path.rglob("feed_month=2/*.parquet"):
        path.write_bytes(b"reading January must not touch this")
    landed = rows(downloads.archives, "url", "payload")
    assert rows(store.read(JANUARY), "url", "payload") == landed[:2]


def test_weighted_sums_are_exact_or_null(spark):
    cases = [
        ("100000000", "2", Decimal(200000005)),
        ("0.333333333333", "3000000000", Decimal("1000000004.999")),
        ("1e9", "2", Decimal(2000000005)),
        ("1e-999999999999", "2", Decimal(5)),
        ("1e40", "2", None),
    ]
    archives = []
    for weight, amount, _ in cases:
        amounts = {"acme:T": "5", "acme:A": amount, "acme:B": "5"}
        stated = (fact(name, text, unitRef="usd") for name, text in amounts.items())
        sums = linkbase(("T", "A", weight), ("T", "B", "1"))
        archives.append(
            make_download_row(
                weight, build_zip(("a.xml", instance(*stated)), ("a_cal.xml", sums))
            )
        )
    checked = check_totals(table(spark, "archives", archives))
    expected = sorted((weight, total, total == 5) for weight, _, total in cases)
    assert rows(checked, "url", "computed", "consistent") == expected


def test_mirror_stores_reports_and_adds_nothing_twice(
    spark, feeds, downloads, tmp_path
):
    mirror = Mirror(spark, str(tmp_path / "a mirror"))
    first = mirror_months(feeds, downloads, mirror, FIRST_QUARTER)

    stored = {
        "2018/01/0000000007-1-xbrl.zip": "downloaded",
        "2018/01/0000000007-2-xbrl.zip": "downloaded",
        "2018/01/0000000007-3-index-xbrl.zip": "packed",
        "2018/02/0000000007-1-xbrl.zip": "downloaded",
        "2018/02/0000000007-5-xbrl.zip": "downloaded",
    }
    incomplete = "2018/02/0000000007-6-index-xbrl.zip"
    files = get_file_mtimes(mirror.folder)
    assert set(files) == set(stored)
    assert sorted(os.listdir(mirror.path)) == ["archives", "manifest", "rejects"]
    with zipfile.ZipFile(
        f"{mirror.folder}/2018/01/0000000007-3-index-xbrl.zip"
    ) as packed:
        members = [
            (member.filename, member.compress_type) for member in packed.infolist()
        ]
    assert members == [("b.xsd", zipfile.ZIP_DEFLATED), ("b.xml", zipfile.ZIP_DEFLATED)]
    sizes = rows(find_in_mirror(first.plan, mirror.folder), "target_path", "size_bytes")
    assert rows(mirror.manifest.read(), "target_path", "size_bytes") == sizes

    second = mirror_months(feeds, downloads, mirror, FIRST_QUARTER)

    assert get_file_mtimes(mirror.folder) == files
    assert dict(rows(first.outcomes(), "target_path", "status")) == stored | {
        incomplete: "failed"
    }
    assert rows(second.outcomes().groupBy("status").count()) == [
        ("failed", 1),
        ("present", 5),
    ]
    assert rows(mirror.rejects.read()) == [
        ("item", "1:3", "missing_field"),
        ("mirror", incomplete, "incomplete_archive"),
        ("month", "xbrlrss-2018-03.xml", "no_feed"),
    ]


def test_mirror_records_the_files_of_a_stopped_run(spark, feeds, downloads, tmp_path):
    interrupted = Mirror(spark, str(tmp_path))
    interrupted.manifest.append = lambda written: stop(written.collect())
    with pytest.raises(SimulatedJobFailure):
        mirror_months(feeds, downloads, interrupted, JANUARY)
    files = get_file_mtimes(interrupted.folder)
    assert len(files) == len(get_file_mtimes(tmp_path)) == 3

    mirror = Mirror(spark, str(tmp_path))
    mirror_months(feeds, downloads, mirror, JANUARY)
    assert get_file_mtimes(mirror.folder) == files
    assert rows(mirror.manifest.read(), "target_path") == [
        (path,) for path in sorted(files)
    ]


def test_feed_text_cannot_lead_out_of_the_mirror(spark, downloads, tmp_path):
    # Hostile items, made up for this test.
    hostile = [item(1, cikNumber="../../../escaped"), item(1, cikNumber="7" * 300)]
    mirror = Mirror(spark, str(tmp_path / "mirror"))
    mirror_months(
        table(spark, "feeds", [feed(1, *hostile)]), downloads, mirror, JANUARY
    )
    assert not list(tmp_path.rglob("*.zip"))
    assert rows(mirror.rejects.read(), "reason") == [("unsafe_path",)] * 2


def test_catalog_merges_replays_resets_and_rebuilds(spark, feeds, tmp_path):
    catalog = Catalog(spark, str(tmp_path))

    def merged(*listings, reset=False):
        upsert_catalog(table(spark, "listings", listings), catalog, reset)
        return rows(catalog.read(), "company", "published", "form_type")

    day, later = date(2018, 1, 31), date(2019, 3, 1)
    first_batch = [
        listing(1),
        listing(2, company_name="BOLT"),
        listing(3, pub_date="soon"),
    ]
    same_day = listing(4, batch_seq=2, form_type="8-K")
    next_year = listing(5, batch_seq=2, pub_date="Fri, 01 Mar 2019 09:00:00 EST")
    assert merged(*first_batch) == [("ACME", day, "10-K"), ("BOLT", day, "10-K")]
    whole = [("ACME", day, "8-K"), ("ACME", later, "10-K"), ("BOLT", day, "10-K")]
    assert merged(same_day, next_year) == whole
    assert merged(*first_batch) == whole
    assert rows(catalog.rejects.read()) == [("listing", "3", "no_publication_date")]
    assert merged(next_year, reset=True) == [("ACME", later, "10-K")]

    rebuild_catalog(parse_feed_items(feeds), catalog)
    assert rows(catalog.read(), "company", "rss_link") == [
        ("ACME & SONS", f"{HOST}/6-index.htm")
    ]
    after_rebuild = listing(6, company_name="ACME & SONS", form_type="4")
    assert merged(after_rebuild) == [("ACME & SONS", day, "4")]


def test_a_merge_rewrites_only_the_month_that_it_changes(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    march = "Thu, 01 Mar 2018 09:00:00 EST"
    listings = [listing(1), listing(2, pub_date=march)]

    def files_after(batch):
        upsert_catalog(table(spark, "listings", batch), catalog)
        return {path.parent for path in tmp_path.rglob("*.parquet")}

    first = files_after(listings)
    assert files_after(listings) == first
    added = files_after([*listings, listing(3, pub_date=march, batch_seq=2)]) - first
    assert [folder.name for folder in added] == ["published_month=201803"]


def test_a_late_older_filing_never_replaces_a_newer_amount(spark, tmp_path):
    latest = LatestAmountsTable(spark, str(tmp_path))
    figure = "7", "us-gaap:Assets", "usd", date(2017, 12, 31), 0
    older = (*figure, Decimal(1), "F1", date(2018, 2, 1))
    newer = (*figure, Decimal(2), "F2", date(2019, 2, 1))
    for report in (newer, older, older):
        latest.merge(make_df(spark, LATEST_SCHEMA, [report]))
    assert rows(latest.read()) == [(*newer, date(2018, 2, 1))]


def test_empty_loads_repeated_reports_and_null_keys_merge(spark, tmp_path):
    latest = LatestAmountsTable(spark, str(tmp_path))
    measure = ("us-gaap:Assets", "usd", date(2017, 12, 31), 0)
    filed = date(2018, 2, 1)
    nameless = (None, *measure, Decimal(1), "F1", filed)
    blank = ("7", *measure, None, "F2", filed)
    for load in ([], [nameless, nameless], [], [nameless, blank]):
        latest.merge(make_df(spark, LATEST_SCHEMA, load))
    assert rows(latest.read()) == [(*nameless, filed), (*blank, filed)]

    files = latest.read().inputFiles()
    latest.merge(make_df(spark, LATEST_SCHEMA, [blank]))
    assert latest.read().inputFiles() == files


def test_row_tables_carry_raw_filings_to_the_analyses(
    spark, feeds, downloads, tmp_path
):
    build_row_tables(feeds, downloads, str(tmp_path))
    inputs = Inputs(spark, str(tmp_path))

    listed = ["F1", "F2", "F3", "F4", "F1", "F5", "F6"]
    assert rows(inputs.table("listings"), "listing_id", "filing_id") == list(
        enumerate(listed, 1)
    )
    assert rows(inputs.elements().groupBy("filing_id").count()) == [
        ("F1", 5),
        ("F3", 1),
        ("F5", 1),
    ]
    assert rows(inputs.reports(), "filing_id", "concept", "span_days", "amount") == [
        ("F1", "acme:Backlog", 0, Decimal(1234000)),
        ("F3", "bolt:Sales", 365, Decimal(7)),
    ]
    assert read_rejects(spark, tmp_path) == [
        ("archive", "F2", "bad_zip"),
        ("archive", "F4", "missing_field"),
        ("archive", "F6", "incomplete_archive"),
    ]


def test_amounts_of_the_sample_archives_are_facts_of_their_instances(
    spark, sample_folder
):
    tables = BruteForce(sample_folder)
    stated = {
        (listed.filing_id, found.name, found.values[3])
        for listed in tables.obtainable.values()
        for found in read_instance(tables.members(listed)).facts
    }
    amounts = rows(
        archive_amounts(spark, sample_folder), "filing_id", "concept", "amount"
    )
    assert len(amounts) > len(stated) / 3
    assert {amount for amount in amounts if amount[2] % 1 == 0} <= stated


@pytest.mark.parametrize(
    "job", [extracts.inventory_archives, extracts.extract_raw_facts]
)
def test_unreadable_archives_are_reported(spark, downloads, tmp_path, job):
    job(downloads.archives, str(tmp_path))
    assert read_rejects(spark, tmp_path) == [("archive", archive_url(2), "bad_zip")]


def test_incomplete_loose_filings_are_reported(spark, feeds, downloads, tmp_path):
    facts = extracts.extract_loose_facts(
        parse_feed_items(feeds), downloads, str(tmp_path)
    )
    assert rows(facts, "xbrl") == [("bolt:sales",)]
    path = "2018/02/0000000007-6-index-xbrl.zip"
    assert read_rejects(spark, tmp_path) == [("mirror", path, "incomplete_archive")]


def test_invalid_listings_are_reported(spark, tmp_path):
    listings = [listing(1), listing(2, cik=None), listing(3, filing_date="02/30/2018")]
    extracts.extract_current_filings(table(spark, "listings", listings), str(tmp_path))
    expected = [("listing", "2", "missing_field"), ("listing", "3", "bad_filing_date")]
    assert read_rejects(spark, tmp_path) == expected


def test_a_context_of_another_filing_leaves_a_fact_dangling(spark, tmp_path):
    elements = table(spark, "xbrl_elements", [("F1", 3, "7", "acme:A", "FY")] * 2)
    contexts = table(spark, "xbrl_contexts", [("F2", 0, "FY")])
    assert rows(extracts.extract_custom_facts(elements, contexts, str(tmp_path))) == []
    assert read_rejects(spark, tmp_path) == [("fact", "F1#3", "no_context")]
