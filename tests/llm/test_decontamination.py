"""Tests for spaced-seed decontamination, checked against brute-force window comparison."""

from __future__ import annotations

import itertools
from random import Random

import pytest

from filingflow.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    flag_contamination,
)
from tests.builders import make_df
from tests.comparing import rows
from tests.llm.corpus import (
    collect_multiset,
    documents,
    with_conflicting_columns,
    words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force(docs, items, seed_family):
    for (doc_id, doc), (item_id, item) in itertools.product(docs, items):
        width = min(seed_family.window, len(item))
        max_mismatches = seed_family.substitutions if width == seed_family.window else 0
        starts = [
            start
            for start in range(len(doc) - width + 1)
            for item_start in range(len(item) - width + 1)
            if sum(
                a != b for a, b in zip(doc[start : start + width], item[item_start:])
            )
            <= max_mismatches
        ]
        if starts and len(item) >= seed_family.shortest:
            yield doc_id, item_id, min(starts), max(starts) + width - 1


@pytest.mark.parametrize(
    "seeds_per_pass", [10**6, 100], ids=["one pass", "several passes"]
)
def test_overlaps_match_brute_force(spark, seeds_per_pass):
    rng = Random(1)
    docs = [(n, words(rng, rng.randint(0, 40), vocabulary=3)) for n in range(150)]
    items = list(
        enumerate(words(rng, n, vocabulary=3) for n in (3, 7, 8, 12, 13, 20, 40, 60))
    )
    texts, benchmark = (
        [(n, " ".join(tokens)) for n, tokens in dataset] for dataset in (docs, items)
    )
    overlaps_df = find_benchmark_overlaps(
        documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, benchmark),
        seeds_per_pass=seeds_per_pass,
    )
    expected = list(brute_force(docs, items, SeedFamily()))
    assert len(expected) > 15
    assert (
        rows(overlaps_df.select("key.doc_id", "item_id", "first_token", "last_token"))
        == expected
    )


def test_detects_overlap_with_any_two_substitutions_but_not_three(spark):
    item = words(Random(2), 13)
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = [
        " ".join("x" if n in positions else word for n, word in enumerate(item))
        for positions in substitutions
    ]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))])
    flagged_df = flag_contamination(documents(spark, enumerate(texts)), benchmark_df)
    expected = [
        (doc_id, len(positions) < 3) for doc_id, positions in enumerate(substitutions)
    ]
    assert rows(flagged_df, "doc_id", "contaminated") == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SeedFamily(masks=("111111",))


def test_flag_contamination_handles_edge_cases(spark):
    rng = Random(3)
    item = " ".join(["Été", *words(rng, 12)])
    reformatted = item.upper().replace(" ", ",\n ")
    long_text = " ".join(words(rng, 300_000)) + f" {item}"
    records = [
        (1, reformatted),
        (1, reformatted),
        (1, "other"),
        (None, item),
        (2, None),
        (3, long_text),
    ]
    benchmark_df = with_conflicting_columns(
        make_df(spark, BENCHMARK_SCHEMA, [(7, item), (7, item), (8, None), (None, "")])
    )
    flagged_df = flag_contamination(documents(spark, records), benchmark_df)
    assert collect_multiset(flagged_df, "doc_id", "contaminated", "item_ids") == {
        (1, True, (7,)): 2,
        (1, False, ()): 1,
        (None, True, (7,)): 1,
        (2, False, ()): 1,
        (3, True, (7,)): 1,
    }


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contamination(
        documents(spark, [(1, "a " * 20)]), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_multiset(flagged_df, "contaminated") == {(False,): 1}
