"""Tests for physical plan properties that job performance depends on."""

from __future__ import annotations

import re

import pytest

from filingflow.operators.mirror import choose_sources
from filingflow.operators.rejects import union_rejects
from filingflow.queries import (
    archives,
    documents,
    downloads,
    feeds,
    financials,
    lookups,
)
from filingflow.queries.inputs import Inputs
from filingflow.session import configured
from filingflow.sources import landed
from filingflow.sources.tables import read_table
from tests.builders import make_df, make_download_row, write_table
from tests.comparing import rows


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan(spark, awkward_folder, capsys):
    def explain(query):
        query(spark, awkward_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan_text):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.fixture
def scattered(spark, tmp_path):
    """Return a landed table with three URLs, each stored in a separate file."""
    for url in "abc":
        write_table(
            tmp_path / "a folder" / url,
            "archives",
            [make_download_row(url, url.encode())],
        )
    return read_table(spark, str(tmp_path / "a folder/*"), "archives")


def test_extraction_does_not_shuffle_archives_or_facts(plan):
    assert get_shuffled_columns(plan(archives.extract_facts)) == set()


def test_reject_collection_does_not_shuffle_archives(plan, monkeypatch):
    monkeypatch.setattr(
        "filingflow.plans.extracts.save_rejects", lambda _, *dfs: union_rejects(*dfs)
    )
    assert not {"payload", "elements", "elem_text"} & get_shuffled_columns(
        plan(archives.run_rejects)
    )


def test_single_row_group_table_is_repartitioned_once_after_filtering(
    plan, monkeypatch
):
    monkeypatch.setattr("filingflow.sources.rowwise._PARSED_BYTES_PER_TASK", 1)
    assert plan(archives.archive_instance_choice).count(") Exchange") == 1
    nodes = re.findall(
        r"\) (Exchange|BroadcastHashJoin|MapInArrow)", plan(archives.extract_facts)
    )
    assert nodes == ["BroadcastHashJoin", "Exchange", "MapInArrow"]


def test_payload_lookup_reads_only_matching_files(spark, scattered, tmp_path):
    result = landed.with_payloads(
        make_df(spark, "url string", [("a",), ("absent",)]), scattered
    )
    (tmp_path / "a folder/b/archives.parquet").write_bytes(b"reading this would fail")
    assert rows(result) == [("a", b"a")]
    assert rows(landed.with_payloads(make_df(spark, "url string", []), scattered)) == []


def test_payloads_are_filtered_before_shuffle_above_broadcast_limit(
    spark, scattered, plan, monkeypatch
):
    monkeypatch.setattr(landed, "BROADCAST_BYTES", 0)
    result = landed.with_payloads(
        make_df(spark, "url string", [("a",)]), scattered.union(scattered)
    )
    assert rows(result) == [("a", b"a")] * 2
    assert re.search(
        r"(?s)Exchange \(\d+\).*BroadcastHashJoin LeftSemi", plan(lambda *_: result)
    )


@pytest.mark.parametrize(
    "query",
    [
        feeds.filing_index,
        archives.archive_instance_choice,
        archives.calculation_tree_closure,
        archives.calculation_check,
        documents.html_document_text,
        documents.document_sections,
        documents.document_table_cells,
    ],
    ids=lambda query: query.__name__,
)
def test_parsing_avoids_shuffles_and_row_wise_python_udfs(plan, query):
    assert not re.search("Exchange|BatchEvalPython", plan(query))


def test_feed_items_are_parsed_once_in_the_jvm(plan):
    plan_text = plan(feeds.filing_index)
    assert plan_text.count("from_xml(") == 1
    assert "Arrow" not in plan_text


def test_month_and_concept_filters_are_pushed_down(plan):
    assert "GreaterThanOrEqual(feed_year,2018)" in plan(feeds.feed_month_status)
    assert "EqualTo(elem_name,us-gaap:Revenues)" in plan(
        financials.quarterly_revenue_series
    )


def test_mirror_planning_does_not_read_archive_payloads(plan):
    def select_sources(spark, folder):
        inputs = Inputs(spark, folder)
        return choose_sources(inputs.targets(), inputs.downloads())

    assert plan(select_sources).count("ReadSchema: struct<url:string>") == 2


def test_name_search_uses_equi_joins(plan):
    assert not re.search("NestedLoop|Cartesian", plan(lookups.company_name_search))


@pytest.mark.parametrize(
    "query",
    [
        lookups.annual_report_lookup,
        downloads.download_outcomes,
        documents.document_text_search,
    ],
    ids=lambda query: query.__name__,
)
def test_window_group_limit_is_applied_before_shuffle(plan, query, monkeypatch):
    # A step materialized to scratch space would not appear in the final plan.
    monkeypatch.setattr("filingflow.operators.lookups.materialize", lambda df: df)
    assert re.search(r"row_number\(\), \d+, Partial", plan(query))


def test_text_comparison_does_not_shuffle_by_word(plan):
    exchanges = re.findall(
        r"hashpartitioning\((.*)\)", plan(documents.annual_report_text_change)
    )
    assert exchanges and all(keys.count("#") == 1 for keys in exchanges)
