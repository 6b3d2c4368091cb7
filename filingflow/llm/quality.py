"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on the features and labels of adjacent lines.
A document's score is the expected fraction of its characters that belong to good lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.llm import chain_crf
from filingflow.llm.arrays import lengths_to_offsets, slice_texts
from filingflow.llm.columns import or_empty
from filingflow.llm.documents import document_key, with_struct_fields
from filingflow.llm.line_features import (
    FEATURE_COUNT,
    extract_line_features,
    first_line_mask,
    with_neighbour_features,
)

# Number of lines per training sequence. Sequences can cross document boundaries.
_CHAIN_LINES = 32

# Floor the scale so features that are nearly constant in training are not amplified at inference.
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class LineModel:
    """A fitted CRF: feature scaling parameters, feature weights and label transitions."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's score and the probability that each of its non-blank lines is good."""
        text_indices, lengths, features = extract_line_features(texts)
        emissions = (
            with_neighbour_features(
                (features - self.centre) / self.spread, text_indices
            )
            @ self.weights
        )
        line_scores = chain_crf.marginals(
            emissions, self.transitions, first_line_mask(text_indices)
        )
        total_chars = np.bincount(text_indices, lengths, len(texts))
        scores = np.bincount(
            text_indices, line_scores * lengths, len(texts)
        ) / np.maximum(total_chars, 1)
        return scores, _group_by_text(line_scores, text_indices, len(texts))


def fit_line_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 5000, penalty: float = 1.0
) -> LineModel:
    """Fit the model to document-level ``labels`` with ``doc_id`` and ``quality`` (1 for good).

    Samples at most ``sample_size`` labelled documents by id hash and collects their line features,
    not their text, to the driver. Lines inherit their document's label. Documents are concatenated
    so that training sequences contain transitions between good and bad.

    Label rows with a null id or quality are ignored, and conflicting labels resolve to bad. If
    there are no labelled lines, the model gives every line a probability of 0.5.
    """
    sample = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.bool_and(F.col("quality") == 1).alias("good"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    features_udf = F.arrow_udf(_extract_flat_features, "array<double>")
    examples = (
        docs.select("doc_id", or_empty("text").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .distinct()
        .select(
            F.xxhash64(document_key()).alias("draw"),
            "good",
            features_udf("text").alias("features"),
        )
        .toArrow()
        .sort_by("draw")
    )
    feature_lists = examples["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, FEATURE_COUNT)
    text_indices = feature_lists.value_parent_indices().to_numpy()[::FEATURE_COUNT]
    return _fit(
        features,
        text_indices,
        examples["good"].to_numpy()[text_indices].astype(int),
        penalty,
    )


def score_quality(
    docs: DataFrame, model: LineModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``line_scores``.

    Each row is scored from its full ``text`` alone, so there is no shuffle and duplicate rows are
    retained. Null or blank text has no lines and scores 0. Existing columns are preserved unless
    an added column has the same name.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        scores, line_scores = model.score(texts)
        fields = [scores, (scores >= threshold).astype(np.int32), line_scores]
        return pa.StructArray.from_arrays(fields, ["score", "predicted", "line_scores"])

    @F.arrow_udf("struct<score: double, predicted: int, line_scores: array<double>>")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(score_batch, slice_texts(texts))

    return with_struct_fields(docs, score_udf(or_empty("text")))


def _fit(
    features: np.ndarray, text_indices: np.ndarray, labels: np.ndarray, penalty: float
) -> LineModel:
    scaling_data = features if len(features) else np.zeros((1, FEATURE_COUNT))
    mean = scaling_data.mean(axis=0)
    scale = np.maximum(scaling_data.std(axis=0), _MIN_FEATURE_SCALE)
    inputs = with_neighbour_features((features - mean) / scale, text_indices)
    is_chain_start = np.arange(len(labels)) % _CHAIN_LINES == 0
    return LineModel(
        mean, scale, *chain_crf.fit(inputs, labels, is_chain_start, penalty)
    )


def _extract_flat_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for texts in slice_texts(batch):
            text_indices, _, features = extract_line_features(texts)
            yield _group_by_text(
                features.ravel(), np.repeat(text_indices, FEATURE_COUNT), len(texts)
            )


def _group_by_text(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)), values
    )
