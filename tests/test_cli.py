"""CLI tests, run in-process with the shared test SparkSession."""

from __future__ import annotations

import pytest

from filingflow.cli import main, parse_arguments
from filingflow.operators.catalog import PER_FILING_KEY
from filingflow.plans.archive_store import ArchiveStore
from filingflow.plans.catalog import Catalog
from filingflow.plans.fact_store import FactStore
from filingflow.plans.mirror import Mirror
from filingflow.sources.months import Months
from filingflow.storage.csv_files import read_facts, read_index
from tests.builders import (
    archive,
    make_document_row,
    fact,
    feed,
    build_feed,
    item,
    listing,
    write_table,
)
from tests.comparing import rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on small tables and returns its output directory."""
    input_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    later_listing = listing(
        2, batch_seq=2, company_name="BOLT", filing_date="03/01/2019"
    )
    write_table(input_dir / "listings.parquet", "listings", [listing(1), later_listing])
    write_table(input_dir, "feeds", [feed(1, item(1)), feed(2, item(2), year=2013)])
    write_table(
        input_dir,
        "archives",
        [archive(1, fact("acme:New")), archive(2, fact("acme:Old"))],
    )
    write_table(input_dir, "single_files", [])
    write_table(
        input_dir, "company_names", [("1", "ACME WORKS, INC."), ("2", "ACME HOMES")]
    )
    write_table(
        input_dir,
        "filing_docs",
        [make_document_row("F1", "<html>2018"), make_document_row("F2", "<p>2019")],
    )

    def run_command(*args):
        main([*args, "--tables", str(input_dir), "--output", output_dir])
        return output_dir

    return run_command


@pytest.mark.parametrize(
    ("arguments", "months"),
    [
        ("", Months.single(2013, 1)),
        ("-y 2018 -m 3", Months.single(2018, 3)),
        ("-f 2018 -t 2019", Months((2018, 1), (2019, 12))),
        ("-f 2018", Months((2018, 1), (2018, 12))),
        ("-t 1999 -y 2005", Months((1999, 1), (1999, 12))),
    ],
)
def test_parses_month_range_or_single_month(arguments, months):
    options = parse_arguments(
        ["mirror", "--tables", "in", "--output", "out", *arguments.split()]
    )
    assert options.months == months


def test_index(spark, run):
    assert (
        read_index(spark, f"{run('index', '-f', '2013', '-t', '2018')}/index").count()
        == 2
    )


def test_facts(spark, run):
    assert rows(read_facts(spark, f"{run('facts', '-y', '2018')}/facts"), "xbrl") == [
        ("acme:new",)
    ]


def test_mirror(run, tmp_path):
    run("mirror")
    assert [path.name for path in tmp_path.rglob("*.zip")] == ["0000000007-2-xbrl.zip"]


def test_mirror_adopts_files_written_by_another_tool(spark, run, tmp_path):
    existing_file = tmp_path / "output/archives/2013/01/0000000007-2-xbrl.zip"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_bytes(b"old")
    assert rows(Mirror(spark, run("mirror", "--adopt")).manifest.read()) == []
    assert existing_file.read_bytes() == b"old"


def test_reads_feeds_from_files(spark, run, tmp_path):
    (tmp_path / "xbrlrss-2013-01.xml").write_bytes(
        build_feed(item(1), item(2), item(3))
    )
    assert (
        read_index(
            spark, f"{run('index', '--feed-files', str(tmp_path))}/index"
        ).count()
        == 3
    )


def test_shelve(spark, run):
    assert rows(ArchiveStore(spark, run("shelve")).read(), "feed_year") == [
        (2013,),
        (2018,),
    ]


def test_store(spark, run):
    assert rows(FactStore(spark, run("store")).facts.read(), "concept") == [
        ("acme:Old",)
    ]


def test_catalog(spark, run):
    catalog = Catalog(spark, run("catalog", "--from-batch", "2"))
    assert rows(catalog.read(), "company") == [("BOLT",)]


def test_stream(spark, run):
    catalog = Catalog(spark, run("stream", "catalog"), PER_FILING_KEY)
    assert rows(catalog.read(), "company", "filing_id") == [
        ("ACME", "F1"),
        ("BOLT", "F2"),
    ]


@pytest.mark.parametrize(
    ("arguments", "column", "values"),
    [
        (["search", "works acme"], "cik", ["1"]),
        (["browse", "7", "--up-to", "20180131"], "filing_id", ["F1"]),
        (["documents", "7", "--count", "1"], "visible_text", ["2019"]),
        (["query", "company_directory"], "company_name", ["ACME", "BOLT"]),
    ],
    ids=["search", "browse", "documents", "query"],
)
def test_query_commands_write_expected_results(spark, run, arguments, column, values):
    assert rows(spark.read.parquet(run(*arguments)), column) == [
        (value,) for value in values
    ]
