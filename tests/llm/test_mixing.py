"""Tests for the temperature solver and temperature-based source sampling."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingflow.llm.mixing import mix_sources, solve_temperature
from tests.llm.corpus import collect_multiset, documents

SIZES = np.array([100.0, 1000.0, 50_000.0])
COUNTS = np.array([3.0, 2.0, 1.0])
TOTAL = SIZES @ COUNTS


def weights(entropy, max_epochs):
    solution = solve_temperature(SIZES, COUNTS, TOTAL, entropy, max_epochs)
    return SIZES**solution.exponent / solution.normaliser


def test_exponent_reaches_target_entropy_or_stops_at_max_epochs():
    smoothed = weights(0.8, 1000)
    assert -(smoothed * np.log(smoothed)) @ COUNTS == pytest.approx(0.8 * math.log(6))
    assert (weights(0.8, 3) * TOTAL / SIZES).max() == pytest.approx(3)
    assert weights(0.01, 3) == pytest.approx(SIZES / TOTAL)
    assert weights(1, 1000) == pytest.approx(1 / 6, abs=1e-5)


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        weights(0.8, 0.5)


@pytest.mark.parametrize("blocks", [16, 65536])
def test_samples_each_source_evenly_up_to_its_token_quota(spark, blocks):
    rng = Random(1)
    sources = ["large"] * 2400 + ["small"] * 150 + [None] * 450
    records = [
        (n, "w " * rng.randint(0, 20), None, source) for n, source in enumerate(sources)
    ]
    docs_df = documents(spark, records)
    columns = "source", "doc_id", "n_tokens", "source_weight", "position"
    sampled = collect_multiset(
        mix_sources(docs_df, budget=30_000, entropy=0.9, blocks=blocks), *columns
    )

    source_weights = {source: weight for source, _, _, weight, _ in sampled}
    assert -sum(w * math.log(w) for w in source_weights.values()) == pytest.approx(
        0.9 * math.log(3)
    )
    for source, weight in source_weights.items():
        source_rows = [row for row in sampled if row[0] == source]
        for fraction in (0.25, 1):
            n_tokens = sum(
                size for _, _, size, _, position in source_rows if position < fraction
            )
            assert n_tokens == pytest.approx(30_000 * weight * fraction, abs=11)
        sample_counts = Counter(doc_id for _, doc_id, *_ in source_rows)
        sample_counts = [
            sample_counts[n] for n, name in enumerate(sources) if name == source
        ]
        assert max(sample_counts) - min(sample_counts) == 1
    rerun_df = mix_sources(
        docs_df.repartition(7), budget=30_000, entropy=0.9, blocks=blocks
    )
    assert collect_multiset(rerun_df, *columns) == sampled


def test_keeps_each_edge_case_row_once_when_entropy_target_is_already_met(spark):
    records = [(1, "a b", None, "x")] * 2 + [
        (None, None),
        (2, "w " * 500_000, None, "y"),
    ]
    docs_df = documents(spark, records).withColumn("epoch", F.lit("old"))
    assert collect_multiset(
        mix_sources(docs_df, entropy=0), "doc_id", "n_tokens", "epoch"
    ) == {
        (1, 3, 0): 2,
        (None, 1, 0): 1,
        (2, 500_001, 0): 1,
    }
