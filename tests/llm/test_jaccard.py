"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from filingflow.llm import queries
from filingflow.llm.jaccard import assign_near_duplicate_components, find_similar_pairs
from filingflow.llm.shingle_sets import JaccardRule, rank_shingle_sets
from filingflow.llm.tables import read_corpus
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import collect_multiset, documents, words


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    starts = range(max(1, len(tokens) - size + 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + size]) for start in starts)


def links(shingle_sets, rule):
    for (left_key, left), (right_key, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if (
            left
            and (similarity := Fraction(len(left & right), len(left | right)))
            >= rule.ratio
        ):
            yield left_key, right_key, float(similarity)


def brute_force(records, rule):
    """Yield the expected ``(doc_id, n_shingles, component_id, component_size)`` for each row."""
    shingle_sets = {
        record: shingles(record[1], rule.shingle_words) for record in records
    }
    components = {record: {record} for record in shingle_sets}
    for a, b, _ in links(shingle_sets, rule):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    for record in records:
        component_id = min(
            (doc_id for doc_id, _ in components[record] if doc_id is not None),
            default=None,
        )
        yield record[0], len(shingle_sets[record]), component_id, len(
            components[record]
        )


def generate_near_duplicates(seed):
    """Generate texts by making small edits to earlier ones, so many pairs are near the threshold."""
    rng = Random(seed)
    texts = [words(rng, rng.randint(1, 70), vocabulary=12) for _ in range(15)]
    for _ in range(250):
        tokens = list(rng.choice(texts))
        pos = rng.randint(0, len(tokens))
        tokens[pos : pos + rng.randint(0, 2)] = words(
            rng, rng.randint(0, 1), vocabulary=12
        )
        texts.append(tokens)
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    "rule", [JaccardRule(3, 0.9), JaccardRule()], ids=["strict", "usual"]
)
def test_components_match_brute_force_on_random_and_edge_case_rows(
    spark, rule, monkeypatch
):
    monkeypatch.setattr("filingflow.llm.jaccard._TILE", 2)
    monkeypatch.setattr("filingflow.llm.jaccard._SIDES", 4)
    long_text = " ".join(words(Random(0), 20_000))
    edge_cases = [None, "", " \t\v", "One", "oNE\r\n", "É", "é", "a\xa0b", "a b"]
    edge_cases += [long_text, long_text + " x"]
    records = [
        *generate_near_duplicates(rule.shingle_words),
        *enumerate(edge_cases, 1000),
    ]
    records += [(None, "one"), (None, "alone"), records[0], (0, "another text")]
    components_df = assign_near_duplicate_components(documents(spark, records), rule)
    actual = collect_multiset(
        components_df, "doc_id", "n_shingles", "component_id", "component_size"
    )
    assert actual == Counter(brute_force(records, rule))


def test_finds_all_similar_pairs_including_at_exact_threshold(spark, monkeypatch):
    monkeypatch.setattr("filingflow.llm.jaccard._SIDES", 8)
    rule = JaccardRule(2, 0.7)
    records = [
        *generate_near_duplicates(1),
        (500, " ".join("abcdefgh")),
        (501, " ".join("abcdefghijk")),
    ]
    ids_by_shingles = {}
    for doc_id, text in records:
        ids_by_shingles.setdefault(shingles(text, 2) or doc_id, []).append(doc_id)
    shingle_sets = {
        ids[0]: key
        for key, ids in ids_by_shingles.items()
        if isinstance(key, frozenset)
    }
    pairs_df, members_df = find_similar_pairs(documents(spark, records), rule)
    assert_same_rows(rows(pairs_df), links(shingle_sets, rule))
    assert rows(pairs_df)[-1] == (500, 501, 0.7)
    assert rows(members_df) == sorted(
        (n, ids[0]) for ids in ids_by_shingles.values() for n in ids
    )


def test_avoids_all_pairs_comparison_for_many_similar_texts(spark):
    """Half the texts form one component; the rest just miss the threshold (about 800M pairs)."""
    prefix = " ".join(words(Random(3), 20))
    id_col = F.col("id")
    suffix = F.when(id_col % 2 == 0, " a{}").otherwise(" a{} b{} c{}")
    text = F.concat(
        F.lit(prefix), F.replace(suffix, F.lit("{}"), id_col.cast("string"))
    )
    docs_df = spark.range(40_000).select(id_col.alias("doc_id"), text.alias("text"))
    components_df = assign_near_duplicate_components(docs_df, JaccardRule(5, 0.82))
    assert rows(components_df.groupBy("component_size").count()) == [
        (1, 20_000),
        (20_000, 20_000),
    ]


def test_prefixes_depend_on_ordering_but_not_block_size(spark):
    docs_df = documents(spark, [*generate_near_duplicates(2), (900, None)])
    one_block, many_blocks = (
        rows(
            rank_shingle_sets(docs_df, rule).select("key.doc_id", "skipped", "prefixes")
        )
        for rule in (JaccardRule(), JaccardRule(block_bytes=500))
    )
    assert one_block == many_blocks
    assert any(
        set(prefixes[0]) != set(prefixes[1]) for *_, prefixes in one_block if prefixes
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="range"):
        JaccardRule(threshold=0)


def test_components_match_brute_force_on_sample_documents(spark, sample_folder):
    records = rows(read_corpus(spark, sample_folder, "documents"), "doc_id", "text")
    expected = list(brute_force(records, JaccardRule(3, 0.9)))
    assert rows(queries.jaccard_components(spark, sample_folder)) == expected
