"""Queries on XBRL concept usage across companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.models.concept_mapping import map_concepts
from filingflow.operators import concepts, similarity
from filingflow.queries.inputs import Inputs


def concept_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reported concept with its usage counts and most common unit."""
    return concepts.concept_dictionary(Inputs(spark, folder).elements())


def custom_fact_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each company's facts that use custom concepts."""
    return concepts.custom_fact_share(Inputs(spark, folder).elements())


def custom_concept_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count the custom concepts each company adds and drops between annual reports."""
    inputs = Inputs(spark, folder)
    return concepts.concept_churn(inputs.elements(), inputs.filings())


def frequent_custom_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent custom concept names across all filers."""
    return concepts.frequent_custom_concepts(Inputs(spark, folder).elements())


def approx_distinct_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct custom concepts and companies using them by month, year and overall."""
    inputs = Inputs(spark, folder)
    return concepts.distinct_concept_estimates(inputs.elements(), inputs.filings())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate amount quantiles for each standard concept and year."""
    return concepts.amount_quantile_estimates(Inputs(spark, folder).reports())


def similar_filers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of companies with similar sets of custom concepts."""
    return similarity.find_similar_filers(Inputs(spark, folder).elements())


def custom_concept_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map each company's custom concepts to standard equivalents, with a mapping status."""
    return map_concepts(*Inputs(spark, folder).concept_evidence())
