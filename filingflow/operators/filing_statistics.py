"""Filing volume, filing lag and reporting gap statistics. All functions take current filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.forms import QUARTERLY_REPORT, is_amendment, is_annual

DAYS_PER_QUARTER = 91

# A longer gap between consecutive periods indicates a missing report.
MAX_REGULAR_GAP_DAYS = 120


def compute_filing_volume(filings: DataFrame) -> DataFrame:
    """Count filings, companies and amendments by year, month and form, with rollup subtotals."""
    rollup_cols = ["filing_year", "filing_month", "form_type"]
    grain = (
        F.when(F.grouping("filing_year") == 1, "all")
        .when(F.grouping("filing_month") == 1, "year")
        .when(F.grouping("form_type") == 1, "month")
        .otherwise("form")
    )
    return (
        filings.withColumns(
            {"filing_year": F.year("filed"), "filing_month": F.month("filed")}
        )
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("filings"),
            F.count_distinct("cik").alias("companies"),
            F.count_if(is_amendment("form_type")).alias("amendments"),
        )
        .select("grain", *rollup_cols, "filings", "companies", "amendments")
    )


def compute_filing_lag_stats(filings: DataFrame) -> DataFrame:
    """Summarise the lag in days from period end to filing date, by year and form.

    Percentiles are exact. They use a histogram with one bin per day, bounded by the date range.
    """
    group_cols = ["filing_year", "form_type"]
    group_window = Window.partitionBy(*group_cols)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("lag"))
        )

    return (
        filings.dropna(subset=["period"])
        .withColumns(
            {"filing_year": F.year("filed"), "lag": F.datediff("filed", "period")}
        )
        .groupBy(*group_cols, "lag")
        .count()
        .withColumn("up_to", F.sum("count").over(group_window.orderBy("lag")))
        .withColumn("total", F.sum("count").over(group_window))
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("filings"),
            (F.sum(F.col("lag") * F.col("count")) / F.sum("count")).alias("mean_lag"),
            percentile(50).alias("median_lag"),
            percentile(90).alias("p90_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def find_reporting_gaps(filings: DataFrame) -> DataFrame:
    """Find gaps in each company's reporting periods, which indicate missed filings or loads."""
    is_periodic = is_annual("form_type") | F.col("form_type").startswith(
        QUARTERLY_REPORT
    )
    prev_period = F.lag("period").over(Window.partitionBy("cik").orderBy("period"))
    gap_quarters = F.round(F.col("gap_days") / DAYS_PER_QUARTER).cast("int")
    return (
        filings.filter(is_periodic)
        .select("cik", "period")
        .dropna()
        .distinct()
        .select(
            "cik",
            prev_period.alias("period_before"),
            F.col("period").alias("period_after"),
        )
        .withColumn("gap_days", F.datediff("period_after", "period_before"))
        .filter(F.col("gap_days") > MAX_REGULAR_GAP_DAYS)
        .withColumn("missed_reports", F.greatest(gap_quarters - 1, F.lit(1)))
    )
