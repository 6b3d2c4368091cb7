"""Search for benchmark passages in training documents using spaced seeds.

A seed is the hash of the tokens that a fixed mask selects from a span of text. It is unaffected by
changes at ignored positions, so passages are found even when words were substituted. Matching seeds
only produce candidate alignments, which are verified against the surrounding tokens. See Ma, Tromp
and Li, "PatternHunter" (2002), and Kucherov, Noé and Roytberg, "Multiseed Lossless
Filtration" (2005).
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.llm.columns import let, or_empty
from filingflow.llm.documents import annotate, document_key
from filingflow.llm.steps import stored_steps
from filingflow.storage.scratch import materialize

# A token is a run of letters, marks and digits. Case and punctuation are ignored.
TOKEN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SeedFamily:
    """Overlap criteria and seed masks, validated to detect every qualifying overlap.

    An overlap is ``window`` consecutive tokens with at most ``substitutions`` mismatches. In a
    mask, 1 marks a hashed token and 0 an ignored one.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "101100010011")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in offsets}
            for mask, offsets in zip(self.masks, self.offsets)
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss overlaps that differ at the tokens {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the hashed tokens in each mask."""
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, in tokens."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum number of tokens that can precede a seed within an overlap."""
        return self.window - self.shortest


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    seeds_per_pass: int = 4_000_000,
) -> DataFrame:
    """Return one row per overlapping pair of document ``key`` and benchmark ``item_id``.

    ``first_token`` and ``last_token`` are the zero-based bounds of the overlaps in the document. An
    item shorter than the window must match exactly and in full. An item shorter than every mask
    never matches, since a match would be indistinguishable from chance. Null text never matches.

    Documents are not shuffled. Their seeds are joined to the benchmark seeds during the scan. About
    ``seeds_per_pass`` benchmark seeds (8 bytes each) are broadcast at a time, so a larger benchmark
    takes several passes. Only the hits and their context tokens are shuffled.
    """
    with stored_steps(docs.sparkSession, "decontamination") as store:
        benchmark_seeds = store(_generate_benchmark_seeds(benchmark, family))
        unique_seeds = store(benchmark_seeds.select("seed").distinct())
        num_passes = max(1, math.ceil(unique_seeds.count() / seeds_per_pass))
        doc_seeds = _generate_seeds(
            docs.select(document_key().alias("key"), "text"), family
        )
        hits = [
            store(
                doc_seeds.join(
                    F.broadcast(
                        unique_seeds.filter(F.pmod("seed", F.lit(num_passes)) == i)
                    ),
                    "seed",
                ).select("key", "start", "seed", _seed_context(family).alias("context"))
            )
            for i in range(num_passes)
        ]
        candidates = reduce(DataFrame.union, hits).join(benchmark_seeds, "seed")
        begin = F.col("start") - family.lead + F.col("shift")
        return materialize(
            candidates.withColumn("shift", F.explode(_matching_shifts(family)))
            .groupBy("key", "item_id")
            .agg(
                F.min(begin).alias("first_token"),
                F.max(begin + F.col("width") - 1).alias("last_token"),
            )
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Add a ``contaminated`` flag and the sorted ``item_ids`` of overlapping benchmark items.

    The full text is searched. Null and empty texts are never flagged, and an empty benchmark flags
    nothing. Duplicate rows are preserved, and duplicate benchmark items count once. Other columns
    pass through, unless an added column has the same name.
    """
    item_ids = F.sort_array(F.collect_list("item_id")).alias("item_ids")
    overlaps = (
        find_benchmark_overlaps(docs, benchmark, family).groupBy("key").agg(item_ids)
    )
    return annotate(
        docs,
        overlaps,
        lambda overlap: {
            "contaminated": overlap.isNotNull(),
            "item_ids": F.coalesce(overlap["item_ids"], F.array()),
        },
    )


def _token_at(offset: int) -> Column:
    return F.get("tokens", F.col("start") + offset)


def _generate_seeds(df: DataFrame, family: SeedFamily) -> DataFrame:
    """Explode ``text`` into one ``seed`` row per token position (``start``) and mask."""
    tokens = F.regexp_extract_all(F.lower(or_empty("text")), F.lit(TOKEN), 0)
    hashes = [
        F.xxhash64(F.lit(mask_index), *map(_token_at, offsets))
        for mask_index, offsets in enumerate(family.offsets)
    ]
    # The outer explode stops Spark from adding a filter that would tokenize every text twice.
    return (
        df.withColumn("tokens", tokens)
        .select("*", F.posexplode_outer("tokens").alias("start", "token"))
        .filter(F.col("start") + family.shortest <= F.size("tokens"))
        .withColumn("seed", F.explode(F.array(*hashes)))
    )


def _seed_context(family: SeedFamily) -> Column:
    """Return the tokens of all windows that can contain the seed, null-padded outside the text."""
    return F.array(*map(_token_at, range(-family.lead, family.window)))


def _generate_benchmark_seeds(benchmark: DataFrame, family: SeedFamily) -> DataFrame:
    num_tokens = F.size("tokens")
    return (
        _generate_seeds(benchmark.select("item_id", "text"), family)
        .select(
            "item_id",
            "seed",
            _seed_context(family).alias("expected"),
            F.least(num_tokens, F.lit(family.window)).alias("width"),
            F.when(num_tokens < family.window, 0)
            .otherwise(family.substitutions)
            .alias("allowed"),
        )
        .distinct()
    )


def _matching_shifts(family: SeedFamily) -> Column:
    """Return the context offsets of windows that match the item within the substitution limit."""

    def mismatch_cost(actual: Column, expected: Column) -> Column:
        return F.coalesce(
            (actual != expected).cast("int"), F.lit(family.substitutions + 1)
        )

    def filter_shifts(costs: Column) -> Column:
        def is_match(shift: Column) -> Column:
            window_costs = F.slice(costs, shift + 1, F.col("width"))
            return F.aggregate(window_costs, F.lit(0), lambda acc, x: acc + x) <= F.col(
                "allowed"
            )

        return F.filter(F.sequence(F.lit(0), F.lit(family.lead)), is_match)

    return let(F.zip_with("context", "expected", mismatch_cost), filter_shifts)
