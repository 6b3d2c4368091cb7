"""Link graph reachability: how many other documents each document reaches, and at what depth.

The input has one row per document: its ``filing_id``, its ``url`` and the ``links`` that resolve
to a document. The number of reachable pairs can be quadratic in the number of documents, so pairs
are never materialized as rows. The result has ``reachable`` and ``max_depth`` for each document
that reaches at least one other.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.operators.graphs import connected_components
from filingflow.operators.keyed import attach
from filingflow.sources.rowwise import expand_rows, get_task_count
from filingflow.storage.scratch import materialize, create_scratch_folder

_SOURCES_PER_TASK = 1000
_LINKS_PER_SALT = 1000


def reach(pages: DataFrame, most_per_task: int = 250_000) -> DataFrame:
    """Compute exact reachability for every document, with no limit on path length.

    Connected components are independent. A component with at most ``most_per_task`` documents and
    links is searched in memory, with the task count scaled to its size. Larger components are
    searched with iterative joins.
    """
    edges = pages.select(
        F.col("url").alias("source"), F.explode("links").alias("target")
    )
    components = connected_components(edges.distinct()).toDF("url", "group")
    labeled_pages = attach(pages, components, ["url"], "left").withColumn(
        "group", F.coalesce("group", "url")
    )
    component_sizes = labeled_pages.groupBy("group").agg(
        F.sum(F.size("links") + 1).alias("size")
    )
    sized_pages = materialize(
        attach(labeled_pages, component_sizes.filter(F.col("size") > 1), ["group"])
    )
    is_small = F.col("size") <= most_per_task
    small_reach = _compute_reach_in_tasks(sized_pages.filter(is_small))
    large_components = sized_pages.filter(~is_small)
    return (
        small_reach
        if large_components.isEmpty()
        else small_reach.union(_compute_reach_with_joins(large_components))
    )


def salt_links(links: DataFrame) -> DataFrame:
    """Add a salt (``lane``) to each link, scaling the salt count (``lanes``) to URL in-degree."""
    salt_counts = links.groupBy("url").agg(
        F.ceil(F.count("*") / _LINKS_PER_SALT).alias("lanes")
    )
    salt = F.pmod(F.xxhash64("filing_id"), F.col("lanes"))
    return attach(links, salt_counts, ["url"]).withColumn("lane", salt)


def propagate_to_referrers(updates: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate the ``bits`` of each ``url`` and ``block`` to every document linking to the URL.

    ``links`` must come from ``salt_links``. A heavily linked URL fans out in the join, which
    adaptive query execution cannot predict, so both sides are explicitly repartitioned by URL and
    salt.
    """
    num_partitions = get_task_count(updates.sparkSession)
    replicated = attach(
        updates, links.select("url", "lanes").distinct(), ["url"]
    ).select(
        "url",
        "block",
        "bits",
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
    )
    links, replicated = (
        df.repartition(num_partitions, "url", "lane") for df in (links, replicated)
    )
    return links.join(replicated.hint("merge"), ["url", "lane"]).select(
        "filing_id", "block", "bits"
    )


def _compute_reach_in_tasks(pages: DataFrame) -> DataFrame:
    members = F.sort_array(F.collect_list(F.struct("filing_id", "url", "links"))).alias(
        "members"
    )
    batch_offsets = F.sequence(
        F.lit(0), F.size("members") - 1, F.lit(_SOURCES_PER_TASK)
    )
    batches = (
        pages.groupBy("group")
        .agg(members)
        .withColumn("first", F.explode(batch_offsets))
        .repartition(get_task_count(pages.sparkSession), "group", "first")
        .drop("group")
    )
    schema = "filing_id string, reachable bigint, max_depth int"
    return expand_rows(batches, ["members", "first"], _breadth_first_search, schema)


def _breadth_first_search(
    members: list[dict], first: int
) -> Iterator[tuple[str, int, int]]:
    """Run a BFS over a component's URLs from each document in the batch starting at ``first``."""
    adjacency = defaultdict(set)
    doc_counts = defaultdict(int)
    for member in members:
        adjacency[member["url"]].update(member["links"])
        doc_counts[member["url"]] += 1
    for source in members[first : first + _SOURCES_PER_TASK]:
        frontier = set(source["links"])
        visited = set()
        depth = 1
        reachable = 0
        max_depth = 0
        while frontier:
            if newly_reached := sum(map(doc_counts.get, frontier)) - (
                source["url"] in frontier
            ):
                reachable = reachable + newly_reached
                max_depth = depth
            visited |= frontier
            frontier = set().union(*map(adjacency.get, frontier)) - visited
            depth = depth + 1
        if reachable:
            yield source["filing_id"], reachable, max_depth


def _compute_reach_with_joins(pages: DataFrame) -> DataFrame:
    """Run a BFS from all documents at once, advancing one hop per iteration.

    Each row is a bitmask of what one document reaches within a block of 64 documents. An iteration
    writes only the newly set bits, so the iteration number is their distance.
    """
    pages = materialize(
        pages.orderBy("group", "filing_id").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    links = materialize(
        salt_links(pages.select("filing_id", F.explode("links").alias("url")))
    )
    self_bit = F.expr("shiftleft(1L, CAST(number % 64 AS INT))").alias("bits")
    frontier = pages.select(
        "filing_id", F.shiftright("number", 6).alias("block"), self_bit
    )
    scratch_folder = create_scratch_folder(pages.sparkSession, "reach")
    for depth in itertools.count():
        frontier = materialize(frontier, f"{scratch_folder}/depth={depth}")
        visited = pages.sparkSession.read.parquet(scratch_folder)
        if frontier.isEmpty():
            break
        updates = attach(frontier, pages.select("filing_id", "url"), ["filing_id"])
        updates = updates.groupBy("url", "block").agg(F.bit_or("bits").alias("bits"))
        unvisited_mask = F.bitwise_not(F.coalesce(F.bit_or("held"), F.lit(0)))
        frontier = (
            propagate_to_referrers(updates, links)
            .unionByName(
                visited.withColumnRenamed("bits", "held"), allowMissingColumns=True
            )
            .groupBy("filing_id", "block")
            .agg(F.bit_or("bits").bitwiseAND(unvisited_mask).alias("bits"))
            .filter(F.col("bits") != 0)
        )
    return (
        visited.filter(F.col("depth") > 0)
        .groupBy("filing_id")
        .agg(
            F.sum(F.bit_count("bits")).alias("reachable"),
            F.max("depth").alias("max_depth"),
        )
    )
