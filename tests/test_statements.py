"""Tests for fiscal time series, using a synthetic company with figures easy to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from filingflow.functions.concepts import REVENUES
from filingflow.operators.statements import (
    build_annual_statements,
    compute_quarterly_revenues,
    compute_yearly_growth,
)
from filingflow.plans.latest_amounts import LATEST_SCHEMA
from tests.builders import make_df
from tests.comparing import rows


def revenues(spark, *periods):
    records = [
        ("7", REVENUES, "usd", date.fromisoformat(end), days, Decimal(amount))
        for end, days, amount in periods
    ]
    return make_df(spark, LATEST_SCHEMA, records)


def test_fourth_quarter_is_annual_minus_nine_month_revenue(spark):
    latest = revenues(
        spark,
        ("2017-03-31", 90, 10),
        ("2017-06-30", 91, 20),
        ("2017-06-30", 85, 999),
        ("2017-09-30", 92, 30),
        ("2017-09-24", 267, 999),
        ("2017-09-30", 273, 60),
        ("2017-12-31", 365, 55),
        ("2018-06-30", 91, 40),
        ("2018-09-30", 273, 999),
        ("2018-09-30", 280, 999),
        ("2018-12-31", 365, 999),
    )
    assert rows(compute_quarterly_revenues(latest).drop("cik")) == [
        (date(2017, 3, 31), 10, False, None),
        (date(2017, 6, 30), 20, False, None),
        (date(2017, 9, 30), 30, False, None),
        (date(2017, 12, 31), -5, True, 55),
        (date(2018, 6, 30), 40, False, None),
    ]


def test_flat_or_missing_year_resets_growth_streak(spark):
    yearly = {2010: -4, 2011: 0, 2012: 5, 2013: 5, 2014: 10, 2016: 20, 2017: 30}
    latest = revenues(
        spark, *((f"{year}-12-31", 365, amount) for year, amount in yearly.items())
    )
    growth = rows(
        compute_yearly_growth(build_annual_statements(latest)),
        "period_end",
        "growth",
        "growth_streak",
    )
    assert [row[1] for row in growth] == [None, 1.0, None, 0.0, 1.0, None, 0.5]
    assert [row[2] for row in growth] == [0, 1, 2, 0, 1, 0, 1]
