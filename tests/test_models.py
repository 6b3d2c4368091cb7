"""Tests for models and estimates: output rows, held-out performance and data leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingflow.models import amendments, industry, profiles, revenue
from filingflow.models.concept_mapping import held_out_agreement, map_concepts
from filingflow.queries import concepts, concepts_sql, models, models_sql
from filingflow.queries.inputs import Inputs
from tests.builders import time_at, make_df, table
from tests.comparing import assert_matches_sql, assert_same_rows, rows, run_sql

QUARTERS_SCHEMA = "cik string, period_end date, revenue decimal(38,6)"
STATEMENTS_SCHEMA = (
    "cik string, period_end date, revenues decimal(38,6), assets decimal(38,6), "
    "liabilities decimal(38,6)"
)


@pytest.fixture(scope="module")
def large_folder(data_root):
    return str(data_root / "sf0.1")


def held_out(result, *columns):
    return rows(result.filter("data_split = 'test'"), *columns)


def test_industry_classifier_beats_majority_class_baseline(spark, large_folder):
    result = models.industry_classifier(spark, large_folder)
    labels = result.drop("predicted", "confidence")
    assert_matches_sql(labels, models_sql.INDUSTRY_LABELS, large_folder)

    train_counts = Counter(
        name for (name,) in rows(result.filter("data_split = 'train'"), "industry")
    )
    actual, predicted = np.array(held_out(result, "industry", "predicted")).T
    accuracy = np.mean(actual == predicted)
    assert accuracy >= np.mean(actual == train_counts.most_common(1)[0][0]) + 0.3
    assert industry.accuracy(result) == pytest.approx(accuracy)
    assert all(
        name in train_counts and 0 <= p <= 1
        for name, p in rows(result, "predicted", "confidence")
    )


def test_future_industry_codes_do_not_leak_into_classifier(spark, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    recoded_sic = F.when(F.year("filed") >= 2018, "9999").otherwise(F.col("sic"))
    original_predictions, recoded_predictions = (
        rows(
            industry.classify_industries(inputs.elements(), filings),
            "filing_id",
            "predicted",
        )
        for filings in (
            inputs.filings(),
            inputs.filings().withColumn("sic", recoded_sic),
        )
    )
    assert original_predictions == recoded_predictions


def test_amended_reports_get_higher_risk_scores(spark, large_folder):
    result = models.amendment_risk_model(spark, large_folder)
    assert_matches_sql(result.drop("risk"), models_sql.AMENDMENT_LABELS, large_folder)

    amended, risk = np.array(held_out(result, "amended", "risk")).T
    auc = (np.sign(risk[amended == 1, None] - risk[amended == 0]).mean() + 1) / 2
    assert auc >= 0.65
    assert amendments.area_under_curve(result) == pytest.approx(auc, abs=0.01)


def test_future_filings_do_not_change_earlier_risk_scores(spark, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    with_future, without_future = (
        amendments.score_amendment_risk(filings, inputs.elements()).filter(
            "data_split = 'train'"
        )
        for filings in (
            inputs.filings(),
            inputs.filings().filter(F.year("filed") < 2018),
        )
    )
    risks = dict(rows(with_future, "filing_id", "risk"))
    assert len(set(risks.values())) > 1
    assert risks == pytest.approx(dict(rows(without_future, "filing_id", "risk")))


def test_forecasts_beat_seasonal_naive_baseline(spark, large_folder):
    result = models.revenue_forecast(spark, large_folder)
    assert_matches_sql(
        result.drop("forecast"), models_sql.FORECASTABLE_QUARTERS, large_folder
    )

    actual, *predictions = np.array(
        held_out(result, "revenue", "forecast", "year_ago"), float
    ).T
    error, naive_error = (
        np.median(abs(predicted - actual) / actual) for predicted in predictions
    )
    assert error <= 0.8 * naive_error
    assert revenue.median_errors(result)["forecast"] == pytest.approx(error, rel=0.02)


@pytest.mark.parametrize(
    "first_year", [2010, 2018], ids=["trained", "nothing to learn from"]
)
def test_target_quarter_does_not_leak_into_forecast(spark, first_year):
    rng = Random(1)
    period_ends = [
        date(first_year, 3, 31) + timedelta(days=91 * step) for step in range(40)
    ]
    history = [
        (cik, end, Decimal(rng.randint(90, 110)))
        for cik in "ab"
        for end in period_ends[:-1]
    ]

    def run_forecast(last_revenue):
        quarters = make_df(
            spark,
            QUARTERS_SCHEMA,
            [*history, ("a", period_ends[-1], Decimal(last_revenue))],
        )
        return rows(revenue.forecast_revenue(quarters), "cik", "period_end", "forecast")

    baseline = run_forecast(100)
    assert len(baseline) == 69 and all(60 < forecast < 160 for *_, forecast in baseline)
    assert_same_rows(run_forecast(10**15), baseline)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_with_correct_centroid_distances(spark, data_root, size):
    folder = str(data_root / size)
    result = models.filer_profile_clusters(spark, folder)
    assert_matches_sql(
        result.select("cik", *profiles.FEATURE_COLUMNS), models_sql.FILER_RANKS, folder
    )

    actual = np.array(rows(result, *profiles.FEATURE_COLUMNS, "cluster_id", "distance"))
    points = actual[:, :3]
    cluster_ids = actual[:, 3].astype(int)
    distances = actual[:, 4]
    assert set(cluster_ids) == set(range(8))
    centroids = np.array([points[cluster_ids == i].mean(axis=0) for i in range(8)])
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), cluster_ids]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == cluster_ids) >= 0.95
    assert (distances**2).sum() <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()


def test_identical_companies_share_a_cluster(spark):
    statements = [
        (cik, date(2017, 12, 31), Decimal(1), Decimal(2), Decimal(3)) for cik in "abc"
    ]
    result = profiles.cluster_filers(make_df(spark, STATEMENTS_SCHEMA, statements))
    assert rows(result.drop("cik")) == [(0.0, 0.0, 0.0, 0, 0.0)] * 3


def test_approx_distinct_counts_are_within_five_percent(spark, large_folder):
    estimates = rows(concepts.approx_distinct_concepts(spark, large_folder))
    exact = rows(run_sql(concepts_sql.EXACT_DISTINCT_CONCEPTS, large_folder))
    assert [row[0] for row in estimates] == [row[0] for row in exact]
    for estimate, expected in zip(estimates, exact):
        assert estimate[1:] == pytest.approx(expected[1:], rel=0.05, abs=2)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, large_folder):
    estimates = rows(concepts.approx_amount_quantiles(spark, large_folder))
    exact = rows(run_sql(concepts_sql.SORTED_STANDARD_AMOUNTS, large_folder))
    assert [row[:5] for row in estimates] == [(*row[:4], len(row[4])) for row in exact]
    for estimate, (*_, amounts) in zip(estimates, exact):
        for quantile, value in zip((0.1, 0.5, 0.9), estimate[5:]):
            min_rank = max(1, math.floor((quantile - 0.01) * len(amounts)))
            max_rank = math.ceil((quantile + 0.01) * len(amounts))
            assert value in map(float, amounts[min_rank - 1 : max_rank])


def test_concept_mapping_generalizes_from_reviewed_paraphrases(spark):
    subjects = ("Fuel", "Rental", "Patent")
    measures = ("Debt", "Income", "Share")
    standard = [(f"us-gaap:{a}{b}", f"{a} {b}") for a in subjects for b in measures]
    reviewed = [
        ("Owed for diesel", "us-gaap:FuelDebt"),
        ("Gains on lettings", "us-gaap:RentalIncome"),
        ("Owed for inventions", "us-gaap:PatentDebt"),
        ("Gains on inventions", "us-gaap:PatentIncome"),
        ("Diesel in percent", "us-gaap:FuelShare"),
        ("Lettings in percent", "us-gaap:RentalShare"),
        ("Mood of staff", None),
    ] * 3
    expected = {
        "Owed for lettings": ("us-gaap:RentalDebt", "confident"),
        "GAINS ON DIESEL": ("us-gaap:FuelIncome", "confident"),
        "Staff mood": (None, "no_match"),
        None: (None, "no_match"),
    }
    texts = [text for text, _ in reviewed] + list(expected)
    superseded_review = 99, "00", "acme:Own", time_at(days=-1), "us-gaap:RentalDebt"
    reviews = [
        (n, f"{n:02d}", "acme:own", time_at(), target)
        for n, (_, target) in enumerate(reviewed)
    ]
    facts = [("F", n, f"{n:02d}", "acme:Own", "FY") for n in range(len(texts))]
    labels = [(n, f"{n:02d}", "ACME:Own", text) for n, text in enumerate(texts)]
    mapped = map_concepts(
        table(spark, "xbrl_elements", facts * 2),
        table(spark, "concept_labels", labels),
        table(spark, "concept_reviews", [*reviews, superseded_review]),
        table(spark, "standard_concepts", standard),
    )
    outcomes = [(target, "reviewed") for _, target in reviewed] + list(
        expected.values()
    )
    assert rows(mapped, "cik", "standard_concept", "status", "facts") == [
        (f"{n:02d}", *outcome, 1) for n, outcome in enumerate(outcomes)
    ]


def test_matches_and_non_matches_agree_with_held_out_reviews(spark, large_folder):
    agreement = rows(
        held_out_agreement(*Inputs(spark, large_folder).concept_evidence())
    )
    (
        (_, confident_count, confident_accuracy),
        (_, _, uncertain_accuracy),
        (_, no_match_count, no_match_accuracy),
    ) = agreement
    assert confident_count > 300 and confident_accuracy >= 0.85 > uncertain_accuracy
    assert no_match_count > 100 and no_match_accuracy >= 0.8


def test_edge_case_labels_and_reviews_yield_one_row_per_concept(spark, awkward_folder):
    mapped = rows(
        concepts.custom_concept_mapping(spark, awkward_folder), "cik", "custom_concept"
    )
    assert len({(cik, name.lower()) for cik, name in mapped}) == len(mapped) > 10


def test_forecasts_are_robust_to_scale_errors(spark):
    period_ends = [date(2010, 3, 31) + timedelta(days=91 * step) for step in range(6)]
    history = [
        (f"{n}", end, Decimal(100)) for n in range(20) for end in period_ends[:-1]
    ]
    history += [
        (f"{n}", period_ends[-1], Decimal(100_000 if n < 2 else 110)) for n in range(20)
    ]
    forecasts = rows(
        revenue.forecast_revenue(make_df(spark, QUARTERS_SCHEMA, history)), "forecast"
    )
    assert [forecast for (forecast,) in forecasts] == pytest.approx(
        [110] * 20, rel=0.01
    )
