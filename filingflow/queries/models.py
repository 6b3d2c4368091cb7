"""Model queries. Prediction queries log their evaluation metrics on the held-out set."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from filingflow.models import amendments, concept_mapping, industry, profiles, revenue
from filingflow.queries.inputs import Inputs

logger = logging.getLogger(__name__)


def industry_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each filing's industry from the standard concepts it uses."""
    inputs = Inputs(spark, folder)
    predictions = industry.classify_industries(inputs.elements(), inputs.filings())
    logger.info("accuracy on held-out filings: %s", industry.accuracy(predictions))
    return predictions


def amendment_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of amendment for each quarterly and annual report."""
    inputs = Inputs(spark, folder)
    scores = amendments.score_amendment_risk(inputs.filings(), inputs.elements())
    logger.info(
        "area under the curve on held-out reports: %s",
        amendments.area_under_curve(scores),
    )
    return scores


def filer_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster companies into eight peer groups by size, asset turnover and debt ratio."""
    return profiles.cluster_filers(Inputs(spark, folder).statements())


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each quarter's revenue from the company's preceding quarters."""
    forecasts = revenue.forecast_revenue(Inputs(spark, folder).quarters())
    logger.info(
        "median relative errors on held-out quarters: %s",
        revenue.median_errors(forecasts),
    )
    return forecasts


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain each predictive model and return its metrics on the held-out set."""
    errors = revenue.median_errors(revenue_forecast(spark, folder))
    mapping_inputs = Inputs(spark, folder).concept_evidence()
    agreement = concept_mapping.held_out_agreement(*mapping_inputs).collect()
    metrics = [
        ("industry", "accuracy", industry.accuracy(industry_classifier(spark, folder))),
        (
            "amendment_risk",
            "auc",
            amendments.area_under_curve(amendment_risk_model(spark, folder)),
        ),
        ("revenue", "median_error", errors["forecast"]),
        ("revenue", "median_error_of_year_ago", errors["year_ago"]),
        *(
            ("concept_mapping", f"agreement_if_{row.status}", row.agree)
            for row in agreement
        ),
    ]
    return spark.createDataFrame(
        metrics, "model string, measure string, value double"
    ).dropna()
