"""Financial analysis queries on the amounts reported in filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.operators import amounts, quality, statements
from filingflow.operators.filings import build_company_profiles
from filingflow.operators.slices import split_into_slices
from filingflow.plans.latest_amounts import LatestAmountsTable
from filingflow.queries.inputs import NUM_LOADS, Inputs
from filingflow.storage.scratch import materialize, create_scratch_folder


def reported_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing's company-level amounts for both standard and custom concepts."""
    return Inputs(spark, folder).reports()


def latest_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all reported amounts into the latest-amounts table in batches and read it back."""
    target = LatestAmountsTable(spark, create_scratch_folder(spark, "latest-amounts"))
    amounts_df = materialize(Inputs(spark, folder).reports())
    for batch_df in split_into_slices(amounts_df, F.unix_date("filed"), NUM_LOADS):
        target.merge(batch_df)
        target.table.expire()
    return target.read()


def restated_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find amounts restated by a later filing for the same period."""
    return amounts.restated_amounts(Inputs(spark, folder).reports())


def point_in_time_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a point-in-time panel of balance sheet amounts known as of each quarter end."""
    return amounts.point_in_time_amounts(Inputs(spark, folder).reports())


def segment_revenue_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return reported revenue and revenue share by business segment or region."""
    inputs = Inputs(spark, folder)
    return amounts.segment_revenues(inputs.elements(), inputs.contexts())


def annual_statement_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of key financial metrics and ratios per company and fiscal year."""
    return Inputs(spark, folder).statements()


def quarterly_revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarterly revenue per company, with derived Q4 values and trailing-year totals."""
    return Inputs(spark, folder).quarters()


def yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's year-over-year revenue growth and consecutive years of growth."""
    return statements.compute_yearly_growth(Inputs(spark, folder).statements())


def industry_peer_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank companies by revenue within industry and year, with the industry's median margin."""
    inputs = Inputs(spark, folder)
    return statements.compute_peer_ranks(
        inputs.statements(), build_company_profiles(inputs.filings())
    )


def balance_sheet_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether assets equal liabilities plus equity in each filing."""
    return quality.check_balance_sheets(Inputs(spark, folder).reports())


def scale_error_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely scale errors by comparing amounts with the company's historical values."""
    return quality.find_suspected_scale_errors(Inputs(spark, folder).reports())
