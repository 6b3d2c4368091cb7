"""Tests for graph operators on long chains, cycles and hubs, and for the set similarity join."""

from __future__ import annotations

from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from filingflow.operators import reach
from filingflow.operators.graphs import connected_components, resolve_pointer_chains
from filingflow.operators.similarity import find_similar_filers
from filingflow.storage.scratch import materialize
from tests.builders import make_df, table
from tests.comparing import assert_same_rows, rows

EDGES_SCHEMA = "source int, target int"


def test_pointer_resolution_handles_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    expected = [(node, 70, 70 - node) for node in range(70)]
    expected += [(node, None, None) for node, _ in cycles]
    assert (
        rows(resolve_pointer_chains(make_df(spark, EDGES_SCHEMA, chain + cycles)))
        == expected
    )


def test_connected_components_span_long_chains_and_hubs(spark):
    path = Random(1).sample(range(100), 100)
    hub = [(300, node) for node in range(200, 301)]
    edges_df = make_df(
        spark, EDGES_SCHEMA, [*zip(path, path[1:]), *hub, *hub, (400, 400)]
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 301)
    ]
    assert rows(connected_components(edges_df)) == expected


def make_linked_pages(spark, links, urls=None):
    """Build one document per key in ``links``. Its URL is the key unless ``urls`` overrides it."""
    urls = urls or {}
    records = [
        (f"{n}", f"{urls.get(n, n)}", list(map(str, targets)))
        for n, targets in links.items()
    ]
    return make_df(spark, "filing_id string, url string, links array<string>", records)


def test_reachability_on_long_chain_and_large_cycle(spark):
    chain = {n: [n + 1] * (n < 2000) for n in range(2001)}
    cycle = {n: [3000 + (n + 1) % 1500] for n in range(3000, 4500)}
    expected = [(f"{n}", 2000 - n, 2000 - n) for n in range(2000)]
    expected += [(f"{n}", 1499, 1499) for n in cycle]
    assert_same_rows(
        rows(reach.reach(make_linked_pages(spark, chain | cycle))), expected
    )


def test_join_based_reachability_matches_in_memory(spark):
    rng = Random(1)
    hub = dict.fromkeys(range(100, 300), [99]) | {99: range(300, 500)}
    random_graph = {n: rng.sample(range(20), rng.choice([0, 3, 4])) for n in range(30)}
    duplicate_urls = {n: n - 20 for n in range(20, 30)}
    pages_df = make_linked_pages(
        spark, hub | dict.fromkeys(range(300, 500), []) | random_graph, duplicate_urls
    )
    join_result = rows(reach.reach(pages_df, most_per_task=1))
    assert ("100", 201, 2) in join_result
    assert join_result == rows(reach.reach(pages_df))


def test_salting_spreads_hub_across_tasks(spark):
    filing_id = F.col("id").cast("string").alias("filing_id")
    links_df = materialize(
        reach.salt_links(
            spark.range(40_000).select(filing_id, F.lit("hub").alias("url"))
        )
    )
    blocks = [("hub", block, -1) for block in range(10)]
    updates_df = make_df(spark, "url string, block bigint, bits bigint", blocks)
    rows_per_task = rows(
        reach.propagate_to_referrers(updates_df, links_df)
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert (
        sum(count for (count,) in rows_per_task) == 400_000 > 3 * max(rows_per_task)[0]
    )


def test_similarity_join_finds_all_pairs_across_set_sizes(spark):
    rng, vocabulary = Random(1), range(400)
    sets = [{1, 2, 3, 4, 5}] * 300 + [{1, 2, 3, 4}] * 2 + [{1, 2, 3, 4, 6}]
    for size in (5, 6, 8, 12, 15, 16, 17, 24, 31, 33, 50, 70, 130):
        template = rng.sample(vocabulary, size)
        sets += [set(template), set(template[: -(-size * 3 // 5)])]
        for _ in range(12):
            subset = rng.sample(template, rng.randint(size * 3 // 4, size))
            sets.append({*subset, *rng.sample(vocabulary, rng.randint(0, size // 3))})
    elements = [
        (f"F{filer_id}", name, f"{filer_id:010d}", f"own{filer_id}:Name{name}", "FY")
        for filer_id, names in enumerate(sets)
        for name in names
    ]
    expected = [
        (f"{m:010d}", f"{n:010d}", len(a & b), len(a & b) / len(a | b))
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 5 and 5 * len(a & b) >= 3 * len(a | b)
    ]
    assert_same_rows(
        rows(find_similar_filers(table(spark, "xbrl_elements", elements))), expected
    )


def test_shared_boilerplate_generates_no_candidate_pairs(spark):
    """An all-pairs comparison of these companies would produce over a billion pairs."""
    company_id = F.floor(F.col("id") / 10)
    pos = F.col("id") % 10
    elements_df = spark.range(500_000).select(
        company_id.cast("string").alias("cik"),
        F.concat_ws("", F.lit("own:Name"), pos, F.when(pos >= 7, company_id)).alias(
            "elem_name"
        ),
        F.lit("FY").alias("context_ref"),
    )
    assert rows(find_similar_filers(elements_df)) == []
