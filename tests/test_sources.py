"""Tests for months, feeds, archives and instances. All documents, valid or not, are synthetic."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingflow.operators.facts import instance_elements, recover_facts
from filingflow.queries.archives import (
    damaged_instance_recovery,
    malformed_instance_recovery,
)
from filingflow.sources.archives import (
    SIDE_FILE_SUFFIXES,
    list_archive_members,
    pack_archives,
    read_instance,
    select_instance,
)
from filingflow.sources.feed_files import read_feed_files
from filingflow.sources.feeds import parse_feed_items
from filingflow.sources.instances import shred_archive, shred_archives, shred_instances
from filingflow.sources.linkbases import read_calculation_arcs
from filingflow.sources.months import Months, get_landed_months, month_range
from filingflow.sources.rowwise import expand_rows
from filingflow.sources.tables import read_table, register_views
from tests import brute_force
from tests.builders import (
    archive,
    archive_url,
    fact,
    feed,
    build_feed,
    make_df,
    instance,
    item,
    linkbase,
    make_download_row,
    table,
    build_zip,
)
from tests.comparing import sort_rows, rows

FACTS = [
    fact("acme:A", "1 &amp; 2"),
    fact("acme:B", "<![CDATA[<b>]]>", "END"),
    fact("acme:C", "300"),
]


def parse_fact_elements(content: bytes, forgiving: bool = False) -> list[tuple]:
    chunks = shred_archive(build_zip(("a.xml", content)), forgiving=forgiving)
    return [
        element[1:]
        for chunk in chunks
        for element in chunk.elements
        if element[1] is not None
    ]


@pytest.mark.parametrize(
    ("months", "count"),
    [
        (Months.of_years(2018, 2019), 24),
        (Months.of_years(1999, 2000), 24),
        (Months.of_years(to_year=2018), 12),
        (Months.of_years(2019, 2018), 0),
        (Months.single(), 1),
        (Months((2018, 11), (2019, 2)), 4),
    ],
)
def test_month_range_matches_month_filter(spark, months, count):
    assert len(list(months)) == count
    assert rows(month_range(spark, months), "feed_year", "feed_month") == list(months)
    filtered = month_range(spark, Months.of_years(1990, 2030)).filter(months.covers())
    assert rows(filtered, "feed_year", "feed_month") == list(months)


def test_month_range_builds_feed_url(spark):
    urls = rows(
        month_range(spark, Months.single(), "http://filings.example/monthly/"), "url"
    )
    assert urls == [("http://filings.example/monthly/xbrlrss-2013-01.xml",)]


def test_months_rejects_invalid_arguments():
    with pytest.raises(ValueError, match="1 to 12"):
        Months.single(2018, 13)
    with pytest.raises(ValueError, match="from_year"):
        Months.of_years()


def test_empty_feeds_table_has_no_landed_months(spark):
    assert list(get_landed_months(table(spark, "feeds"))) == []


def test_feeds_are_read_in_their_declared_encoding(spark):
    names = {
        "UTF-8": "Ωmega “€” \ufffd",
        "windows-1252": "Café “€”",
        "ISO-8859-1": "Café",
    }
    names |= {
        "ISO-8859-15": "€URO",
        "UTF-16": "Ω😀",
        "UTF-16BE": "Ω",
        "Shift_JIS": "株式会社",
    }
    feeds = [
        feed(feed_id, payload=build_feed(item(1, companyName=name), encoding=encoding))
        for feed_id, (encoding, name) in enumerate(names.items())
    ]
    items = parse_feed_items(table(spark, "feeds", feeds))
    assert rows(items, "feed_id", "company_name") == list(enumerate(names.values()))


def test_item_with_invalid_bytes_is_not_well_formed(spark):
    valid = build_feed(item(1, title="?"), item(2))
    invalid = valid.replace(b">?<", b">\x81<")
    payloads = [
        invalid.replace(b"UTF-8", name)
        for name in (b"UTF-8", b"windows-1252", b"no-such")
    ]
    feeds = table(
        spark, "feeds", [feed(n, payload=payload) for n, payload in enumerate(payloads)]
    )
    assert (
        rows(parse_feed_items(feeds), "item_pos", "well_formed")
        == [(0, False)] * 3 + [(1, True)] * 3
    )


def test_tag_and_attribute_names_are_case_sensitive(spark):
    case_variants = (
        '<TITLE>up</TITLE><Enclosure url="a"/><enclosure type="x" URL="b"/><guiD/>'
    )
    item_xml = item(1, description='<![CDATA[<TITLE> URL="c">]]>')
    items = parse_feed_items(
        table(spark, "feeds", [feed(1, item_xml.replace(">", f">{case_variants}", 1))])
    )
    expected = "Filing 1", archive_url(1), [archive_url(1)], '<TITLE> URL="c">'
    assert rows(items, "title", "guid", "enclosure_urls", "summary") == [expected]


def test_snapshot_directory_is_read_as_feeds(spark, tmp_path):
    for snapshot, count in (("monday", 1), ("tuesday", 2)):
        (tmp_path / snapshot).mkdir()
        (tmp_path / snapshot / "xbrlrss-2018-03.xml").write_bytes(
            build_feed(*[item(1)] * count)
        )
    (tmp_path / "notes.xml").write_bytes(build_feed(item(2)))
    feeds = read_feed_files(spark, str(tmp_path))
    assert feeds.dtypes == table(spark, "feeds").dtypes
    counts = (
        parse_feed_items(feeds).groupBy("feed_id", "feed_year", "feed_month").count()
    )
    assert rows(counts.drop("feed_id")) == [(2018, 3, 1), (2018, 3, 2)]
    assert read_feed_files(spark, str(tmp_path), stream=True).isStreaming


def test_malformed_and_truncated_items_do_not_affect_other_items(spark):
    payload = build_feed(item(1, title="R & D"), item(2), item(3))[:-50]
    items = parse_feed_items(table(spark, "feeds", [feed(1, payload=payload)]))
    expected = [(0, False, None), (1, True, "F2")]
    assert rows(items, "item_pos", "well_formed", "filing_id") == expected


@pytest.mark.parametrize(
    ("names", "picked"),
    [
        (
            ["a.xsd", "a_cal.xml", "a_def.xml", "a_lab.xml", "a_pre.xml", "a.xml"],
            "a.xml",
        ),
        (["b.xml", "a.xml"], "b.xml"),
        (["a_ref.xml", "a.xml"], "a_ref.xml"),
        (["A.XSD", "a.xml"], "A.XSD"),
        (["axsd", "a_lab.xml"], None),
    ],
)
def test_first_non_auxiliary_member_is_selected_as_instance(names, picked):
    assert (
        read_instance(build_zip(*((name, b"") for name in names))).member_name == picked
    )


def test_instance_selection_skips_additional_suffixes():
    payload = build_zip(("a.htm", b""), ("a.xml", b""))
    assert read_instance(payload, (*SIDE_FILE_SUFFIXES, ".htm")).member_name == "a.xml"


def test_archive_pack_and_unpack_round_trip(spark):
    files = [
        ("x", 1, "same.xml", b""),
        ("x", 0, "same.xml", b"\0" * 9000),
        ("y", 0, "é.xsd", b"y"),
    ]
    schema = "filing string, member_pos int, member_name string, payload binary"
    packed = pack_archives(make_df(spark, schema, files))
    members = list_archive_members(packed, with_content=True)
    assert rows(members, "filing", "member_pos", "member_name", "content") == sort_rows(
        files
    )
    assert rows(packed) == rows(
        pack_archives(make_df(spark, schema, files[::-1]).repartition(3))
    )
    assert all(len(payload) < 500 for _, payload in rows(packed))


def test_shredding_archives_matches_shredding_selected_instances(spark):
    archives = table(spark, "archives", [archive(1, *FACTS)])
    instances = select_instance(archives, with_content=True).select(
        "url", "fetched_at", "content"
    )
    archive_elements = rows(instance_elements(shred_archives(archives)))
    assert len(archive_elements) == len(FACTS)
    assert rows(instance_elements(shred_instances(instances))) == archive_elements


def test_expand_rows_handles_output_spanning_multiple_batches(spark):
    sizes = make_df(
        spark, "name string, megabytes int", [("a", 20), ("b", 0), ("c", 30)]
    ).coalesce(1)
    blocks = expand_rows(
        sizes, ["megabytes"], lambda n: [(bytes(1 << 20),)] * n, "block binary"
    )
    totals = blocks.groupBy("name").agg(F.sum(F.length("block")))
    assert rows(totals) == [("a", 20 << 20), ("c", 30 << 20)]


def test_indentation_does_not_affect_parsed_facts():
    compact = instance(*FACTS)
    assert parse_fact_elements(
        compact.replace(b"><", b">\r\n\t<")
    ) == parse_fact_elements(compact)


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16", "Shift_JIS", "ISO-8859-7"])
def test_instances_are_read_in_their_declared_encoding(encoding):
    text = f'<?xml version="1.0" encoding="{encoding}"?><x>{fact("acme:A", "Ω")}</x>'
    assert [row[6] for row in parse_fact_elements(text.encode(encoding))] == ["Ω"]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        instance(*FACTS)[:-1],
        instance(*FACTS) + b"<second/>",
        b'<?xml version="1.0" encoding="no-such"?>' + instance(*FACTS),
        b'<!DOCTYPE x [<!ENTITY e SYSTEM "file:///made-up">]>'
        + instance(fact("acme:A", "&e;")),
    ],
    ids=["empty", "cut", "two roots", "unknown encoding", "entity"],
)
def test_malformed_instance_is_rejected(content):
    assert list(shred_archive(build_zip(("a.xml", content)))) == [
        ([], [], "bad_xml", None)
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(st.dictionaries(st.integers(0, 10_000), st.integers(0, 255), max_size=4))
def test_corrupt_archives_do_not_raise(mutations):
    payload = bytearray(
        build_zip(("a_cal.xml", linkbase(("A", "B", "1"))), ("a.xml", b"<x/>"))
    )
    for position, value in mutations.items():
        payload[position % len(payload)] = value
    assert next(shred_archive(bytes(payload))).reason in (
        None,
        "bad_zip",
        "no_instance",
        "bad_xml",
    )
    assert read_calculation_arcs(bytes(payload)) in ({}, {"acme:A": [("acme:B", "1")]})


def test_complete_facts_are_recovered_after_truncation_at_any_offset():
    content = instance(*FACTS)
    end_offsets = [
        content.index(fact_xml.encode()) + len(fact_xml) for fact_xml in FACTS
    ]
    for offset in range(len(content)):
        complete_count = sum(end <= offset for end in end_offsets)
        recovered = parse_fact_elements(content[:offset], forgiving=True)
        assert (
            recovered[:complete_count] == parse_fact_elements(content)[:complete_count]
        )
        assert [closed for *_, closed in recovered[complete_count:]] in ([], [False])


@pytest.mark.parametrize(
    ("written", "text", "closed"),
    [
        ('<acme:A contextRef="FY">1</ACME:A>', "1", True),
        ('<acme:A contextRef="FY">1</acme:Typo>', "1", False),
        ('<acme:A contextRef=FY contextRef="END">1</acme:A>', "1", True),
        (
            '<acme:A contextRef="FY">1 < 2 &copy &amp; 3</acme:A>',
            "1 < 2 &copy & 3",
            True,
        ),
        ('<acme:A contextRef="FY"><p>one<br> two</acme:A>', "one two", True),
    ],
)
def test_malformed_fact_does_not_affect_other_facts(written, text, closed):
    malformed, *others = parse_fact_elements(instance(written, *FACTS), forgiving=True)
    assert (malformed[2], malformed[6], malformed[-1]) == ("FY", text, closed)
    assert [other[1:] for other in others] == [
        valid[1:] for valid in parse_fact_elements(instance(*FACTS))
    ]


def test_large_instance_chunks_resolve_trailing_context_and_header():
    trailing_context = (
        '<context id="LATE"><period><instant>2019-01-01</instant></period></context>'
    )
    facts = (fact("acme:A", f"{number:0200d}", "LATE") for number in range(15_000))
    content = instance(*facts, trailing_context, fact("dei:DocumentType", "10-K"))
    chunks = list(shred_archive(build_zip(("a.xml", content))))
    assert len(chunks) > 3 and all(
        chunk.header == {"doc_type": "10-K"} for chunk in chunks
    )
    assert [context[0] for chunk in chunks for context in chunk.contexts] == [0, 1, 2]
    actual = [
        (row[0], int(row[6]), row[8]) for row in parse_fact_elements(content)[:-1]
    ]
    assert actual == [(number, number, "2019-01-01") for number in range(15_000)]
    assert [
        chunk.reason for chunk in shred_archive(build_zip(("a.xml", content[:-1])))
    ] == ["bad_xml"]


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (malformed_instance_recovery, "archives"),
        (damaged_instance_recovery, "damaged_archives"),
    ],
    ids=["archives", "damaged_archives"],
)
def test_recovery_finds_every_fact_start_tag_in_sample_data(
    spark, data_root, query, name
):
    folder, expected = str(data_root / "sf0.01"), []
    for url, payload in rows(read_table(spark, folder, name), "url", "payload"):
        if brute_force.read_instance(brute_force.unzip(payload)).problem == "bad_xml":
            content = re.sub(
                rb"(?s)<!--.*?(-->|\Z)", b"", read_instance(payload).content
            )
            names = re.findall(rb"<([^\s<>]+)[^<>]*\scontextRef=[^<>]*>", content)
            expected += [
                (url, fact_no, name.decode()) for fact_no, name in enumerate(names)
            ]
    assert (
        expected
        and rows(query(spark, folder), "url", "fact_no", "elem_name") == expected
    )


def test_recovery_tolerates_unbalanced_tags_ampersands_and_entities(spark):
    malformed = b'<!DOCTYPE x [<!ENTITY co "Acme">]>' + instance(
        '<acme:Open contextRef="FY">1',
        fact("acme:Next", "R & D of &co;", "END"),
        "</stray>",
    )
    archives = table(
        spark,
        "archives",
        [archive(1, *FACTS), make_download_row("bad", build_zip(("a", malformed)))],
    )
    assert rows(
        recover_facts(archives), "url", "elem_name", "elem_text", "instant_text"
    ) == [
        ("bad", "acme:Next", "R & D of &co;", "2017-12-31"),
        ("bad", "acme:Open", "1", None),
    ]


def test_tables_can_be_queried_with_sql(spark, awkward_folder):
    register_views(spark, awkward_folder)
    assert spark.sql("SELECT count(*) FROM lookups").first()[0] == 80
