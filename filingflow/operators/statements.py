"""Financial statements, time series and rankings built from each company's latest amounts.

A company has one row per date here, so the calendar bounds the size of every per-company window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filingflow.functions.concepts import BALANCE_SHEET, INCOME_STATEMENT, REVENUES
from filingflow.functions.numbers import ratio, relative_change
from filingflow.operators.amounts import USD_UNIT
from filingflow.operators.keyed import attach, latest_per_key
from filingflow.operators.ordered import contains_rank, compute_value_ranks
from filingflow.storage.scratch import materialize

# Minimum and maximum length, in days, of each type of fiscal period.
QUARTER_DAYS = (80, 100)
NINE_MONTH_DAYS = (260, 285)
YEAR_DAYS = (350, 380)


def company_period_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by period end."""
    return Window.partitionBy("cik").orderBy("period_end")


def build_annual_statements(latest_amounts: DataFrame) -> DataFrame:
    """Build key USD figures and ratios per company and fiscal year. Missing figures are null."""
    concept = F.col("concept")
    span_days = F.col("span_days")
    is_annual_income = concept.isin(*INCOME_STATEMENT.values()) & span_days.between(
        *YEAR_DAYS
    )
    is_balance = concept.isin(*BALANCE_SHEET.values()) & (span_days == 0)
    line_items = INCOME_STATEMENT | BALANCE_SHEET
    return (
        latest_amounts.filter(
            concept.isin(*line_items.values()) & (F.col("unit") == USD_UNIT)
        )
        .filter(is_annual_income | is_balance)
        .groupBy("cik", "period_end")
        .agg(
            *(
                _value_of_longest_span("amount", concept == name).alias(label)
                for label, name in line_items.items()
            )
        )
        .dropna(how="all", subset=["revenues", "net_income"])
        .withColumn("net_margin", ratio("net_income", "revenues"))
        .withColumn("debt_ratio", ratio("liabilities", "assets"))
    )


def compute_quarterly_revenues(latest_amounts: DataFrame) -> DataFrame:
    """Compute quarterly USD revenue per company, with a trailing four-quarter total if consecutive.

    Companies don't report a fourth quarter, so it is ``derived`` as the full year minus the
    nine-month period with the same start date. If several periods of the same type share an end
    date, the longest is used.
    """
    span_days = F.col("span_days")
    months = F.col("months")
    period_months = (
        F.when(span_days.between(*QUARTER_DAYS), 3)
        .when(span_days.between(*NINE_MONTH_DAYS), 9)
        .when(span_days.between(*YEAR_DAYS), 12)
    )
    period_start_window = Window.partitionBy("cik", F.date_sub("period_end", span_days))
    quarters = (
        latest_amounts.filter(
            (F.col("concept") == REVENUES) & (F.col("unit") == USD_UNIT)
        )
        .withColumn("months", period_months)
        .filter(months.isNotNull())
        .repartition("cik")
        .groupBy("cik", "period_end", "months")
        .agg(
            F.max_by("amount", span_days).alias("amount"),
            F.max(span_days).alias("span_days"),
        )
        .withColumn(
            "remainder",
            F.col("amount")
            - _value_of_longest_span("amount", months == 9).over(period_start_window),
        )
        .groupBy("cik", "period_end")
        .agg(
            _value_of_longest_span("amount", months == 3).alias("reported"),
            _value_of_longest_span("remainder", months == 12).alias("remainder"),
        )
        .select(
            "cik",
            "period_end",
            F.coalesce("reported", "remainder").alias("revenue"),
            F.isnull("reported").alias("derived"),
        )
        .dropna(subset=["revenue"])
    )
    trailing_revenue = F.sum("revenue").over(company_period_window().rowsBetween(-3, 0))
    return (
        with_consecutive_quarters_flag(quarters, steps=3)
        .withColumn("trailing_year", F.when(F.col("unbroken"), trailing_revenue))
        .drop("unbroken")
    )


def with_consecutive_quarters_flag(quarters: DataFrame, steps: int) -> DataFrame:
    """Add ``unbroken``: whether the last ``steps`` gaps between period ends each span a quarter."""
    gap_days = F.datediff(
        "period_end", F.lag("period_end").over(company_period_window())
    )
    quarterly_gap_count = F.count_if("_regular").over(
        company_period_window().rowsBetween(1 - steps, 0)
    )
    return (
        quarters.withColumn("_regular", gap_days.between(*QUARTER_DAYS))
        .withColumn("unbroken", quarterly_gap_count == steps)
        .drop("_regular")
    )


def compute_yearly_growth(statements: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth and the number of consecutive years of growth."""
    window = company_period_window()
    gap_days = F.datediff("period_end", F.lag("period_end").over(window))
    prior_revenues = F.when(
        gap_days.between(*YEAR_DAYS), F.lag("revenues").over(window)
    )
    has_grown = F.col("revenues") > F.col("prior_revenues")
    last_streak_reset = F.max(F.when(has_grown, None).otherwise(F.col("year_no"))).over(
        window
    )
    return (
        statements.dropna(subset=["revenues"])
        .withColumns(
            {"prior_revenues": prior_revenues, "year_no": F.row_number().over(window)}
        )
        .select(
            "cik",
            "period_end",
            "revenues",
            "prior_revenues",
            relative_change("revenues", "prior_revenues").alias("growth"),
            (F.col("year_no") - last_streak_reset).alias("growth_streak"),
        )
    )


def compute_peer_ranks(statements: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank companies by revenue within their industry and year, and add the group's median margin.

    Industry sizes can be heavily skewed, so ranks and medians use range-partitioned blocks.
    """
    industry_key = ["sic", "report_year"]
    positive_revenues = statements.filter(F.col("revenues") > 0).select(
        "cik",
        F.year("period_end").alias("report_year"),
        "period_end",
        "revenues",
        "net_margin",
    )
    latest_per_year = latest_per_key(
        positive_revenues, ["cik", "report_year"], ["period_end"]
    )
    companies = materialize(
        latest_per_year.join(profiles.select("cik", "sic").dropna(), "cik")
    )

    peer_count = F.col("total")
    ranks = compute_value_ranks(companies, industry_key, "revenues").select(
        *industry_key,
        "revenues",
        peer_count.alias("peers"),
        (peer_count - F.col("below") - F.col("equal") + 1)
        .cast("int")
        .alias("revenue_rank"),
    )
    medians = (
        compute_value_ranks(companies, industry_key, "net_margin")
        .filter(
            contains_rank(F.ceil(peer_count / 2))
            | contains_rank(F.floor(peer_count / 2) + 1)
        )
        .groupBy(*industry_key)
        .agg(F.avg("net_margin").alias("median_margin"))
    )
    totals = companies.groupBy(*industry_key).agg(
        F.sum("revenues").alias("industry_revenues")
    )
    ranked = attach(companies, ranks, [*industry_key, "revenues"])
    return attach(
        ranked, totals.join(medians, industry_key, "left"), industry_key
    ).select(
        "cik",
        "report_year",
        "sic",
        "revenues",
        "net_margin",
        "peers",
        "revenue_rank",
        ratio("revenues", "industry_revenues").alias("revenue_share"),
        "median_margin",
    )


def _value_of_longest_span(value_col: str, condition: Column) -> Column:
    """Return ``value_col`` from the row with the longest span among those meeting ``condition``."""
    return F.max_by(value_col, F.when(condition, F.col("span_days")))
