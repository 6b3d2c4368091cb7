"""Forecast quarterly revenue from the previous five quarters, with one model for all companies."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.models.holdout import (
    DEFAULT_CUTOFF,
    data_split,
    held_out_rows,
    training_rows,
)
from filingflow.operators.statements import (
    company_period_window,
    with_consecutive_quarters_flag,
)
from filingflow.storage.scratch import materialize

HISTORY_QUARTERS = 5

# A quarter whose absolute log ratio to the history median exceeds this is treated as misreported.
_MAX_LOG_RATIO = math.log(4)

# Baseline lag weights (year-ago quarter times the latest year-over-year growth), then the
# intercept. The ridge penalty shrinks the fit towards them with the strength of a few examples, so
# an empty training set yields the baseline.
_DEFAULT_WEIGHTS = np.array([1.0, 0.0, 0.0, 1.0, -1.0, 0.0])
_RIDGE_PENALTY = 0.05

# An example with a log residual of this size gets half weight; outliers get almost none.
_CAUCHY_SCALE = 0.25
_IRLS_ITERATIONS = 3


def forecast_revenue(quarters: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Forecast every quarter that follows five consecutive ones, all six with positive revenue.

    The model is linear in log revenue normalized by the five-quarter median, so it learns growth
    and seasonality from companies of any size. A lagged value reported in the wrong scale is
    replaced with that median.
    """
    examples = materialize(_build_examples(quarters, cutoff))
    forecast = F.exp(F.col("level") + _predict(_fit(training_rows(examples)))).alias(
        "forecast"
    )
    return examples.select(
        "cik", "period_end", "data_split", "revenue", "year_ago", forecast
    )


def median_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the held-out median relative error of ``forecast`` and the ``year_ago`` baseline."""
    revenue = F.col("revenue").cast("double")
    errors = (
        F.percentile_approx(F.abs(F.col(name) - revenue) / revenue, 0.5).alias(name)
        for name in ("forecast", "year_ago")
    )
    return held_out_rows(forecasts).agg(*errors).first().asDict()


def _fit(train_df: DataFrame) -> np.ndarray:
    """Fit ridge regression with Cauchy loss using IRLS, with one aggregation per iteration."""
    num_features = len(_DEFAULT_WEIGHTS)
    weights = _DEFAULT_WEIGHTS
    terms = [*(f"inputs[{index}]" for index in range(num_features)), "label"]
    sums_sql = ", ".join(
        f"sum(trust * {left} * {right})"
        for left in terms[:num_features]
        for right in terms
    )
    for _ in range(_IRLS_ITERATIONS):
        scaled_residual = (F.col("label") - _predict(weights)) / _CAUCHY_SCALE
        weighted_df = train_df.withColumn(
            "trust", 1 / (1 + scaled_residual * scaled_residual)
        )
        totals = weighted_df.selectExpr(f"array({sums_sql})").first()[0]
        moments = np.array([total or 0.0 for total in totals]).reshape(
            num_features, num_features + 1
        )
        weights = np.linalg.solve(
            moments[:, :-1] + _RIDGE_PENALTY * np.eye(num_features),
            moments[:, -1] + _RIDGE_PENALTY * _DEFAULT_WEIGHTS,
        )
    return weights


def _predict(weights: np.ndarray) -> Column:
    return sum(
        weight * F.col("inputs")[index] for index, weight in enumerate(weights.tolist())
    )


def _log_ratio(revenue: Column) -> Column:
    log_ratio = F.log(revenue) - F.col("level")
    return F.when(F.abs(log_ratio) <= _MAX_LOG_RATIO, log_ratio).otherwise(0.0)


def _build_examples(quarters: DataFrame, cutoff: date) -> DataFrame:
    revenue_lags = (
        F.lag("revenue", offset).over(company_period_window())
        for offset in range(1, HISTORY_QUARTERS + 1)
    )
    level = F.col("level")
    return (
        with_consecutive_quarters_flag(quarters, HISTORY_QUARTERS)
        .withColumn("earlier", F.array(*revenue_lags))
        .filter(F.col("unbroken") & (F.least(F.array_min("earlier"), "revenue") > 0))
        .withColumn("level", F.log(F.sort_array("earlier")[HISTORY_QUARTERS // 2]))
        .select(
            "cik",
            "period_end",
            data_split("period_end", cutoff).alias("data_split"),
            "revenue",
            F.col("earlier")[3].alias("year_ago"),
            level,
            F.array_append(F.transform("earlier", _log_ratio), 1.0).alias("inputs"),
            (F.log("revenue") - level).alias("label"),
        )
    )
