"""Score quarterly and annual reports by how likely they are to be amended."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.forms import ANNUAL_REPORT, QUARTERLY_REPORT, is_amendment
from filingflow.functions.numbers import ratio
from filingflow.models.holdout import (
    DEFAULT_CUTOFF,
    data_split,
    held_out_rows,
    training_rows,
)
from filingflow.operators.concepts import count_facts
from filingflow.operators.filings import match_amendments_to_originals
from filingflow.operators.keyed import attach
from filingflow.storage.scratch import materialize

# Smoothing pseudocounts, which set the amendment rate for a company with no filing history.
_PRIOR_AMENDMENTS = 0.5
_PRIOR_FILINGS = 5

# Longer filing lags mostly come from incorrect periods and must not dominate a linear model.
_MAX_LAG_DAYS = 180


def score_amendment_risk(
    filings: DataFrame, elements: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each report's predicted amendment ``risk`` and whether it was actually amended.

    Fits a logistic regression on features known at the filing date: form type, filing lag, share
    of custom facts and the company's historical amendment rate. Training uses only reports and
    amendments filed before the cutoff.
    """
    examples = materialize(_build_examples(filings, elements, cutoff))
    examples = examples.withColumn("features", array_to_vector(F.col("features")))
    train_df = training_rows(examples)
    num_reports, num_amended = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_amended < num_reports:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
        scored = model.transform(examples)
        risk = vector_to_array(F.col("probability"))[1]
    else:
        scored = examples
        risk = F.lit((num_amended + _PRIOR_AMENDMENTS) / (num_reports + _PRIOR_FILINGS))
    return scored.select("filing_id", "data_split", "amended", risk.alias("risk"))


def area_under_curve(scores: DataFrame) -> float | None:
    """Return the ROC AUC on the holdout set, or ``None`` if it does not contain both classes."""
    holdout = held_out_rows(scores).select(
        "risk", F.col("amended").cast("double").alias("label")
    )
    min_label, max_label = holdout.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(holdout)


def _build_examples(filings: DataFrame, elements: DataFrame, cutoff: date) -> DataFrame:
    first_amendments = (
        match_amendments_to_originals(filings)
        .groupBy(F.col("original_id").alias("filing_id"))
        .agg(F.min("filed").alias("first_amended"))
    )
    custom_shares = count_facts(elements, "filing_id").select(
        "filing_id", ratio("custom_facts", "facts").alias("custom_share")
    )
    reports = filings.filter(F.col("form_type").isin(ANNUAL_REPORT, QUARTERLY_REPORT))
    return (
        attach(reports, _historical_amendment_rates(filings), ["cik", "filed"])
        .join(custom_shares, "filing_id", "left")
        .join(first_amendments, "filing_id", "left")
        .select(
            "filing_id",
            data_split("filed", cutoff).alias("data_split"),
            F.isnotnull("first_amended").alias("amended"),
            (data_split("first_amended", cutoff) == "train")
            .cast("double")
            .alias("label"),
            _build_features().alias("features"),
        )
    )


def _historical_amendment_rates(filings: DataFrame) -> DataFrame:
    """Compute the smoothed amendment rate per company and filing date, using only earlier dates."""
    history_window = (
        Window.partitionBy("cik")
        .orderBy("filed")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def running_total(col_name: str) -> Column:
        return F.coalesce(F.sum(col_name).over(history_window), F.lit(0))

    rate = (running_total("amendments") + _PRIOR_AMENDMENTS) / (
        running_total("filings") + _PRIOR_FILINGS
    )
    return (
        filings.groupBy("cik", "filed")
        .agg(
            F.count("*").alias("filings"),
            F.count_if(is_amendment("form_type")).alias("amendments"),
        )
        .select("cik", "filed", rate.alias("amendment_rate"))
    )


def _build_features() -> Column:
    is_annual = (F.col("form_type") == ANNUAL_REPORT).cast("double")
    lag_days = F.least(
        F.greatest(F.datediff("filed", "period"), F.lit(0)), F.lit(_MAX_LAG_DAYS)
    )
    return F.array(
        is_annual,
        lag_days * is_annual,
        lag_days * (1 - is_annual),
        F.isnull("period").cast("double"),
        F.coalesce("custom_share", F.lit(0.0)),
        F.isnull("custom_share").cast("double"),
        F.log("amendment_rate"),
    )
