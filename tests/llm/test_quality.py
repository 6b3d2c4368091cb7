"""Tests for the line quality model, using brute-force label enumeration and held-out documents."""

from __future__ import annotations

import itertools
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filingflow.llm import chain_crf, queries
from filingflow.llm.line_features import extract_line_features, with_neighbour_features
from filingflow.llm.quality import fit_line_model, score_quality
from filingflow.llm.tables import read_corpus
from tests.builders import make_df
from tests.comparing import rows
from tests.llm.corpus import collect_multiset, documents, prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(rng, count):
    """Generate synthetic, deliberately corrupted text."""
    return prose(rng, count).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    generators = [junk if doc_id % 4 == 0 else prose for doc_id in range(200)]
    texts = [
        "\n".join(generate(rng, rng.randint(3, 60)) for _ in range(4))
        for generate in generators
    ]
    labels = [
        (doc_id, int(generate is prose)) for doc_id, generate in enumerate(generators)
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 1), (999, 0), labels[2]]
    docs_df = documents(
        spark, [*enumerate(texts), (5, texts[5]), (3, None), (None, "")]
    )
    return fit_line_model(
        docs_df, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(2, 2))
    chains = [rng.normal(size=n) for n in (5, 1, 9, 2)]
    expected = []
    for emissions in chains:
        paths = np.array(list(itertools.product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected.extend(weights @ paths / weights.sum())
    is_start = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    actual = chain_crf.marginals(np.concatenate(chains), transitions, is_start)
    assert actual == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(20, 3)), rng.integers(2, size=20), np.arange(20) % 7 == 0
    params = rng.normal(size=7)
    loss, gradient = chain_crf.negative_log_likelihood(params, *sample)
    perturbed_params = params + np.eye(7) / 1e6
    perturbed_losses = [
        chain_crf.negative_log_likelihood(p, *sample)[0] for p in perturbed_params
    ]
    assert (np.array(perturbed_losses) - loss) * 1e6 == pytest.approx(
        gradient, abs=1e-4
    )


def test_neighbour_features_do_not_cross_document_boundaries():
    doc_indices, lengths, features = extract_line_features(
        pa.array(["a\n\n bb \nccc", "", "éé"])
    )
    assert (doc_indices.tolist(), lengths.tolist()) == ([0, 0, 0, 2], [1, 2, 3, 2])
    context_features = with_neighbour_features(np.exp(features[:, :1]), doc_indices)
    assert context_features[:, :3].round().tolist() == [
        [1, 1, 2],
        [2, 1, 3],
        [3, 2, 3],
        [2, 2, 2],
    ]


def test_document_score_is_length_weighted_mean_of_line_scores(model):
    rng = Random(2)
    lines = [prose(rng, 80) for _ in range(6)] + [junk(rng, 16) for _ in range(6)]
    (score,), (line_scores,) = model.score(pa.array(["\n".join(lines)]))
    probabilities = line_scores.as_py()
    assert min(probabilities[:5]) > 0.9 and max(probabilities[7:]) < 0.1
    assert score == pytest.approx(
        np.average(probabilities, weights=list(map(len, lines)))
    )


def test_score_quality_handles_edge_cases(spark, model):
    rng = Random(3)
    clean, corrupted = prose(rng, 40), junk(rng, 40)
    mostly_corrupted = "\n".join([clean, *(junk(rng, 8) for _ in range(20_000))])
    records = [
        (1, clean),
        (1, clean),
        (None, corrupted),
        (2, None),
        (3, " \n"),
        (4, mostly_corrupted),
    ]
    scores_df = score_quality(
        documents(spark, records).withColumn("score", F.lit("old")), model
    )
    assert collect_multiset(scores_df, "doc_id", "predicted") == {(1, 1): 2} | {
        (n, 0): 1 for n in (None, 2, 3, 4)
    }


def test_model_fitted_without_labels_returns_neutral_score(spark):
    untrained_model = fit_line_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_multiset(
        score_quality(documents(spark, [(1, "Text.")]), untrained_model), "score"
    ) == {(0.5,): 1}
    assert score_quality(documents(spark, []), untrained_model).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    scores_df = queries.quality_scores(spark, data_dir)
    labels_df = read_corpus(spark, data_dir, "labels")
    predictions = rows(
        scores_df.filter("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            np.mean(
                [y_pred == label for y_true, y_pred in predictions if y_true == label]
            )
            >= 0.9
        )
    scored_rows = rows(scores_df, "doc_id", "held_out", "score")
    assert all(
        held_out == (zlib.crc32(b"%d" % n) % 5 == 0) and 0 <= p <= 1
        for n, held_out, p in scored_rows
    )

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rerun_df = queries.quality_scores(spark, str(tmp_path))
    assert rows(rerun_df, "doc_id", "held_out", "score") == scored_rows
