"""Predict a filing's industry from its standard concepts to impute missing industry codes."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.models.holdout import (
    DEFAULT_CUTOFF,
    data_split,
    held_out_rows,
    training_rows,
)
from filingflow.storage.scratch import materialize


def classify_industries(
    elements: DataFrame, filings: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the two-digit SIC code of every current filing that uses a US-GAAP concept.

    The model is naive Bayes on binary concept features, so it trains in a single pass. The public
    vocabulary bounds both a filing's set of concepts and the size of the model. If the training
    set is empty, ``predicted`` and ``confidence`` are null.
    """
    concept = F.lower("elem_name")
    filing_concepts = (
        elements.filter(concept.startswith("us-gaap:"))
        .groupBy("filing_id")
        .agg(F.collect_set(concept).alias("concepts"))
    )
    split = F.when(F.isnull("sic"), "unlabelled").otherwise(data_split("filed", cutoff))
    labels = filings.select(
        "filing_id",
        split.alias("data_split"),
        F.substring("sic", 1, 2).alias("industry"),
    )
    examples = materialize(labels.join(filing_concepts, "filing_id"))
    train_df = training_rows(examples)
    if train_df.isEmpty():
        return examples.select(
            *labels.columns,
            F.lit(None).cast("string").alias("predicted"),
            F.lit(None).cast("double").alias("confidence"),
        )

    vocab_size = train_df.select(F.explode("concepts")).distinct().count()
    stages = [
        StringIndexer(
            inputCol="industry", outputCol="label", stringOrderType="alphabetAsc"
        ),
        CountVectorizer(
            inputCol="concepts", outputCol="features", binary=True, vocabSize=vocab_size
        ),
        NaiveBayes(),
    ]
    label_indexer, vectorizer, classifier = Pipeline(stages=stages).fit(train_df).stages
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted",
        labels=list(label_indexer.labelsArray[0]),
    )
    return label_decoder.transform(
        classifier.transform(vectorizer.transform(examples))
    ).select(
        *labels.columns,
        "predicted",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on held-out filings, or ``None`` if there are none."""
    is_correct = (F.col("predicted") == F.col("industry")).cast("double")
    return held_out_rows(predictions).agg(F.avg(is_correct)).first()[0]
