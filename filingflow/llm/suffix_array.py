"""Build a suffix array and its longest common prefix (LCP) array using only DataFrame operations.

The input holds many sequences, with one row per symbol: ``position`` (globally unique, consecutive
within a sequence), ``end`` (the exclusive end position of the sequence) and ``symbol`` (a
non-negative number). Each row also represents the suffix starting at that position.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm.ordering import long_array, with_ordered_id, previous_ordered_id
from filingflow.llm.steps import Store


def doubling_depths(max_length: int, required_depth: int) -> list[int]:
    """Return prefix lengths that start at 1 and at most double at each step.

    The lengths include ``required_depth`` and reach at least ``max_length``.
    """
    depths = [1]
    while depths[-1] < max(max_length, required_depth):
        doubled = 2 * depths[-1]
        depths.append(
            required_depth if depths[-1] < required_depth < doubled else doubled
        )
    return depths


def suffix_array(symbols: DataFrame, depths: Sequence[int], store: Store) -> DataFrame:
    """Add each suffix's sort position as ``place``, and its prefix ``ranks`` at each depth.

    Uses prefix doubling (Manber and Myers, 1993): each pass ranks the distinct pairs of a prefix's
    rank and the following prefix's rank. Pairs are deduplicated before sorting, so a substring
    shared by many sequences does not cause skew. A sequence is excluded from later passes once the
    depth covers it, and its shorter rank arrays sort before those of suffixes that extend it.
    """
    sequence_window = Window.partitionBy("end").orderBy("position")
    length = F.col("end") - F.first("position").over(sequence_window)
    active = symbols.withColumns({"ranks": F.array("symbol"), "length": length})
    active, completed = store(active), []
    for depth, next_depth in itertools.pairwise(depths):
        completed.append(active.filter(F.col("length") <= depth))
        rank = F.element_at("ranks", -1)
        paired = active.filter(F.col("length") > depth).withColumns(
            {
                "head": rank,
                "tail": F.lead(rank, next_depth - depth, -1).over(sequence_window),
            }
        )
        pair_ranks = with_ordered_id(
            paired.select("head", "tail").distinct(), ["head", "tail"], "rank"
        )
        active = store(
            paired.join(pair_ranks, ["head", "tail"])
            .withColumn("ranks", F.array_append("ranks", F.col("rank")))
            .drop("head", "tail", "rank")
        )
    suffixes = reduce(DataFrame.unionByName, completed, active).drop("length")
    return store(with_ordered_id(suffixes, ["ranks", "position"], "place"))


def with_common_prefixes(
    suffixes: DataFrame, depths: Sequence[int], store: Store
) -> DataFrame:
    """Add ``lcp``, the length of the prefix each suffix shares with its predecessor in the array.

    The matching ranks of adjacent suffixes bound their LCP between two depths. Pairs that advance
    together through consecutive positions form a chain and end at the same mismatch, so symbols are
    compared only for the first pair of each chain. This takes O(n log n) comparisons in total
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    position, prev = F.col("position"), F.col("other")
    predecessors = suffixes.select(
        F.struct("place", "position", "end", "ranks").alias("other")
    )
    rank_matches = F.zip_with(
        "ranks", prev["ranks"], lambda rank, prev_rank: rank == prev_rank
    )
    num_matches = F.coalesce(
        F.array_size(F.filter(rank_matches, lambda x: x)), F.lit(0)
    )
    min_suffix_length = F.least(F.col("end") - position, prev["end"] - prev["position"])
    lcp_bounds = suffixes.join(
        predecessors, previous_ordered_id(suffixes, "place") == prev["place"], "left"
    )
    lcp_bounds = lcp_bounds.withColumns(
        {
            "at_least": F.least(
                min_suffix_length, F.get(long_array([0, *depths]), num_matches)
            ),
            "at_most": F.least(
                min_suffix_length, F.get(long_array(depths), num_matches) - 1
            ),
            "distance": prev["position"] - position,
        }
    ).drop("other")

    sequence_window = Window.partitionBy("end").orderBy("position")
    is_unresolved = F.col("at_least") < F.col("at_most")
    extends_chain = (
        F.lag(F.when(is_unresolved, F.col("distance")))
        .over(sequence_window)
        .eqNullSafe(F.col("distance"))
    )
    chained = store(
        lcp_bounds.withColumn(
            "chain", F.when(is_unresolved & ~extends_chain, position)
        ).withColumn(
            "chain", F.when(is_unresolved, F.max("chain").over(sequence_window))
        )
    )
    mismatches = _find_mismatches(chained.filter(F.col("chain") == position), suffixes)
    lcp = F.coalesce(F.col("stop") - position, "at_least")
    return chained.join(mismatches, ["end", "chain"], "left").select(
        *suffixes.columns, lcp.alias("lcp")
    )


def _find_mismatches(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Find each chain's ``stop``, the position where its suffixes diverge from their predecessors."""
    start = F.col("chain") + F.col("at_least")
    limit = F.col("chain") + F.col("at_most")
    probes = pairs.select(
        "end",
        "chain",
        "distance",
        limit.alias("limit"),
        F.explode(F.sequence(start, limit - 1)).alias("here"),
    )
    symbols = symbols.select("position", "symbol")
    stop = F.when(F.col("mine") != F.col("theirs"), F.col("here")).otherwise(
        F.col("limit")
    )
    return (
        probes.withColumn("there", F.col("here") + F.col("distance"))
        .join(symbols.toDF("here", "mine"), "here")
        .join(symbols.toDF("there", "theirs"), "there")
        .groupBy("end", "chain")
        .agg(F.min(stop).alias("stop"))
    )
