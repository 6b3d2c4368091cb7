"""Temperature sampling: flatten the source distribution and resample the corpus to match it.

A source's weight is its share of all tokens raised to an exponent, normalised. An exponent of 1
preserves the original proportions, and 0 weights all sources equally.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm.columns import as_nullable, word_count
from filingflow.llm.documents import document_key, unique_column_name
from filingflow.llm.ordering import with_running_totals
from filingflow.llm.steps import stored_steps
from filingflow.operators.keyed import attach
from filingflow.storage.scratch import materialize

# Number of high hash bits used to split a permutation into ranges for running totals.
_RANGE_BITS = 7
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Temperature:
    """The sampling ``exponent`` and the sum of per-source token counts, each raised to it."""

    exponent: float
    normaliser: float

    def weight(self, tokens: Column) -> Column:
        """Return the sampling weight of a source with the given token count."""
        return F.pow(tokens, self.exponent) / self.normaliser


def solve_temperature(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: float,
    entropy: float,
    max_epochs: float,
) -> Temperature:
    """Find the exponent by bisection, given that ``counts[i]`` sources have ``sizes[i]`` tokens.

    Chooses the largest exponent whose weights have at least ``entropy`` times the entropy of a
    uniform distribution. If that would repeat a source more than ``max_epochs`` times, chooses the
    smallest exponent that satisfies the epoch limit instead.
    """
    if not 0 <= entropy <= 1:
        raise ValueError("entropy must lie between 0 and 1")
    if not len(sizes):
        return Temperature(1.0, 1.0)
    if budget > max_epochs * (sizes @ counts):
        raise ValueError(f"{max_epochs} epochs of all sources do not fill the budget")

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def meets_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return (
            -(weights * np.log(weights)) @ counts
            >= entropy * math.log(counts.sum()) - _TOLERANCE
        )

    def is_within_epoch_limit(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= max_epochs

    exponent = max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(is_within_epoch_limit, 1.0, 0.0),
    )
    return Temperature(exponent, float(sizes**exponent @ counts))


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    entropy: float = 0.95,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    blocks: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` tokens (default: the corpus total), weighted by ``source``.

    See ``solve_temperature`` for how ``entropy`` and ``max_epochs`` determine the weights. A
    document's size is ``tokens`` (default: its word count) plus one end-of-document token. Each
    source is hashed into ``blocks`` blocks, which are read in a new order every epoch until the
    source's quota is met to the nearest document. No document is sampled twice until every
    document in its source has been sampled once.

    Returns one row per sample, independent of input partitioning. Adds ``n_tokens``, ``epoch``
    (zero-based), ``source_weight`` and ``position`` (0 to 1). When sorted by ``position``, any
    contiguous range of rows has roughly the same source mix. Null is treated as a separate source,
    null text has zero words, and duplicate rows are sampled like any others. Existing columns are
    preserved unless an added column has the same name.
    """
    doc_hash = F.xxhash64(F.lit(seed), document_key())
    content_tokens = (
        word_count("text") if tokens is None else F.greatest(tokens, F.lit(0))
    )
    n_tokens = content_tokens.cast("long") + 1
    source_key = as_nullable(F.struct("source")).alias("origin")
    block_key = F.struct(source_key, F.pmod(doc_hash, F.lit(blocks)).alias("block"))
    with stored_steps(docs.sparkSession, "mixing") as store:
        block_sizes = docs.groupBy(block_key.alias("home")).agg(
            F.sum(n_tokens).alias("tokens")
        )
        block_sizes = store(block_sizes.select("home.*", "tokens"))
        quotas = _compute_quotas(block_sizes, budget, entropy, max_epochs)
        schedule = materialize(
            _schedule_blocks(store(_permute_blocks(block_sizes, quotas, seed)))
        )

    block_col, size_col, midpoint_col, schedule_col = (
        unique_column_name(docs, n) for n in ("block", "size", "middle", "turn")
    )
    running_window = (
        Window.partitionBy(block_col)
        .orderBy(doc_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (F.col(schedule_col)["begin"] + F.col(midpoint_col)) / F.col(
        schedule_col
    )["quota"]
    return (
        docs.withColumns({block_col: block_key, size_col: n_tokens})
        .withColumn(
            midpoint_col, F.sum(size_col).over(running_window) - F.col(size_col) / 2
        )
        .join(schedule.toDF(block_col, schedule_col), block_col)
        .filter(position < 1)
        .withColumns(
            {
                "n_tokens": F.col(size_col),
                "epoch": F.col(schedule_col)["epoch"],
                "source_weight": F.col(schedule_col)["weight"],
                "position": position,
            }
        )
        .drop(block_col, size_col, midpoint_col, schedule_col)
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Find the point closest to ``end`` satisfying ``predicate``, which must hold at ``start``."""
    if predicate(end):
        return end
    for _ in range(60):
        midpoint = (start + end) / 2
        start, end = (midpoint, end) if predicate(midpoint) else (start, midpoint)
    return start


def _compute_quotas(
    blocks: DataFrame, budget: int | None, entropy: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``size``, ``weight`` and token ``quota``.

    Only a histogram of source sizes is collected to the driver. A corpus of n tokens has fewer
    than sqrt(2n) distinct sizes, regardless of the number of sources.
    """
    sources = blocks.groupBy("origin").agg(F.sum("tokens").alias("size"))
    size_histogram = np.array(
        sorted(sources.groupBy("size").count().collect()), float
    ).reshape(-1, 2)
    sizes, counts = size_histogram.T
    target_tokens = float(sizes @ counts if budget is None else budget)
    weight = solve_temperature(
        sizes, counts, target_tokens, entropy, max_epochs
    ).weight(F.col("size"))
    return sources.withColumns(
        {"weight": weight, "quota": F.round(weight * target_tokens).cast("long")}
    )


def _permute_blocks(blocks: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and source epoch, with ``lot`` as the sort key within the epoch."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("size")).cast("int") - 1
    )
    return (
        attach(blocks, quotas.filter(F.col("quota") > 0), ["origin"])
        .withColumn("epoch", F.explode(epochs))
        .withColumn("lot", F.xxhash64(F.lit(seed), "origin", "epoch", "block"))
    )


def _schedule_blocks(permuted_blocks: DataFrame) -> DataFrame:
    """Return each (block, epoch) whose ``begin`` token offset is within its source's quota."""
    range_key = F.struct("epoch", F.shiftright("lot", 64 - _RANGE_BITS).alias("range"))
    keyed_blocks = permuted_blocks.withColumn("stretch", range_key)
    return (
        with_running_totals(
            keyed_blocks,
            "origin",
            "stretch",
            ["lot", "block"],
            {"end": F.col("tokens")},
        )
        .withColumn("begin", F.col("end") - F.col("tokens"))
        .filter(F.col("begin") < F.col("quota"))
        .select(
            F.struct("origin", "block").alias("home"),
            F.struct("epoch", "begin", "quota", "weight").alias("turn"),
        )
    )
