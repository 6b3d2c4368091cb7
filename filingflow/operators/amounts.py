"""Exact, unscaled amounts reported in filings, used as the input to all financial analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.concepts import BALANCE_SHEET, REVENUES
from filingflow.functions.evaluation import evaluate_once
from filingflow.functions.forms import is_amendment
from filingflow.functions.numbers import amount, ratio, relative_change
from filingflow.functions.text import trimmed
from filingflow.operators.filings import FILING_ORDER
from filingflow.operators.keyed import attach, prefilter_groups
from filingflow.operators.ordered import with_lag_and_lead
from filingflow.storage.scratch import materialize

# Identifies what an amount measures. Add filing_id to key a reported amount, cik to key a figure.
MEASURE_KEY = ["concept", "unit", "period_end", "span_days"]
FIGURE_KEY = ["cik", *MEASURE_KEY]

USD_UNIT = "usd"


def numeric_facts(elements: DataFrame) -> DataFrame:
    """Return facts that have a unit and a valid numeric value, parsed into ``amount``."""
    return (
        elements.filter(
            F.col("context_ref").isNotNull() & F.col("unit_ref").isNotNull()
        )
        .select("*", evaluate_once(amount=amount(trimmed("elem_text"))))
        .filter(F.col("amount").isNotNull())
    )


def reported_amounts(
    elements: DataFrame, contexts: DataFrame, filings: DataFrame
) -> DataFrame:
    """Return each current filing's company-wide amounts per concept, unit and period.

    ``contexts`` is the output of ``filing_contexts``. ``span_days`` is 0 for an instant and the
    inclusive day count for a duration. Duplicate facts in a filing resolve to the first occurrence.

    Facts are shuffled once, by filing, so each key holds at most one XBRL instance's facts.
    """
    period = F.struct(
        F.col("context_end").alias("period_end"),
        F.when(F.col("period_kind") == "instant", 0)
        .otherwise(F.datediff("context_end", "period_date") + 1)
        .alias("span_days"),
    )
    periods = (
        contexts.filter((F.col("period_kind") != "other") & (F.col("dim_count") == 0))
        .groupBy("filing_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("context_id", period))).alias(
                "periods"
            )
        )
    )
    filing_cols = ["cik", "form_type", "filed"]
    # Join the filing metadata to the contexts first, so the facts need only one join.
    filing_periods = periods.join(
        filings.select("filing_id", *filing_cols), "filing_id"
    )
    facts = numeric_facts(elements).select(
        "filing_id",
        "context_ref",
        "pos",
        F.col("elem_name").alias("concept"),
        F.lower("unit_ref").alias("unit"),
        "amount",
    )
    return (
        facts.join(filing_periods, "filing_id")
        .withColumn("period", F.try_element_at("periods", "context_ref"))
        .filter(F.col("period").isNotNull())
        .select("*", "period.*")
        .groupBy("filing_id", *MEASURE_KEY, *filing_cols)
        .agg(F.min_by("amount", "pos").alias("amount"))
        .select("filing_id", *MEASURE_KEY, "amount", *filing_cols)
    )


def latest_amounts(reports: DataFrame) -> DataFrame:
    """Return each company's latest amount per figure and the date the figure was first filed."""
    return combine_latest(to_latest_amounts_schema(reports))


def to_latest_amounts_schema(reports: DataFrame) -> DataFrame:
    """Project reported amounts to the ``latest_amounts`` schema without deduplicating."""
    first_filed = F.col("filed").alias("first_filed")
    return reports.select(*FIGURE_KEY, "amount", "filing_id", "filed", first_filed)


def combine_latest(rows: DataFrame, key: Sequence[str] = FIGURE_KEY) -> DataFrame:
    """Merge ``latest_amounts`` rows into one per figure, regardless of row order or duplicates.

    ``key`` lists the figure key columns in any order and may add functionally dependent columns.
    """
    return (
        rows.groupBy(*key)
        .agg(
            F.max(F.struct(*FILING_ORDER, "amount")).alias("last"),
            F.min("first_filed").alias("first_filed"),
        )
        .select(*key, "last.amount", "last.filing_id", "last.filed", "first_filed")
    )


def restated_amounts(reports: DataFrame) -> DataFrame:
    """Return reported amounts that differ from the previous report of the same figure.

    Most figures never change, so they are filtered out before sorting.
    """
    candidates = prefilter_groups(
        materialize(reports), FIGURE_KEY, F.min("amount") != F.max("amount")
    )
    return (
        with_lag_and_lead(candidates, FIGURE_KEY, FILING_ORDER, ["filing_id", "amount"])
        .filter(F.col("amount") != F.col("previous.amount"))
        .select(
            "filing_id",
            *MEASURE_KEY,
            "cik",
            "filed",
            F.col("previous.filing_id").alias("previous_filing_id"),
            F.col("previous.amount").alias("old_amount"),
            F.col("amount").alias("new_amount"),
            relative_change("amount", "previous.amount").alias("relative_change"),
            is_amendment("form_type").alias("by_amendment"),
        )
    )


def point_in_time_amounts(reports: DataFrame) -> DataFrame:
    """Return balance sheet figures as known at each quarter end, avoiding backtest look-ahead bias.

    The panel runs from a company's first filing to its last and forward-fills quarters without
    one. Reports are first reduced to one per quarter, so the calendar bounds the window size.
    """
    window = Window.partitionBy("cik", "concept").orderBy("quarter")
    fill_end = F.coalesce(F.add_months(F.lead("quarter").over(window), -3), "quarter")
    quarters = F.sequence("quarter", "last_quiet", F.expr("INTERVAL 3 MONTHS"))
    return (
        balance_sheet_amounts(reports)
        .filter(F.col("unit") == USD_UNIT)
        .groupBy("cik", "concept", F.trunc("filed", "quarter").alias("quarter"))
        .agg(F.max(F.struct("period_end", *FILING_ORDER, "amount")).alias("known"))
        .withColumns({"known": F.max("known").over(window), "last_quiet": fill_end})
        .withColumn("quarter", F.explode(quarters))
        .withColumn("as_of", F.last_day(F.add_months("quarter", 2)))
        .select(
            "cik",
            "concept",
            "as_of",
            "known.amount",
            "known.period_end",
            "known.filing_id",
        )
        .withColumn("age_days", F.datediff("as_of", "period_end"))
    )


def balance_sheet_amounts(amounts: DataFrame) -> DataFrame:
    """Filter reported or latest amounts to assets, liabilities and equity with instant periods."""
    return amounts.filter(
        F.col("concept").isin(*BALANCE_SHEET.values()) & (F.col("span_days") == 0)
    )


def segment_revenues(elements: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return USD revenue per segment or region, and its share of the total for the same axis.

    Only durations with exactly one dimension are used, since finer breakdowns would double-count.
    """
    segments = (
        contexts.filter(
            (F.col("period_kind") == "duration") & (F.col("dim_count") == 1)
        )
        .select(
            "filing_id",
            F.col("context_id").alias("context_ref"),
            F.col("period_date").alias("period_start"),
            F.col("context_end").alias("period_end"),
            F.inline("dims"),
        )
        .dropna()
    )
    revenues = numeric_facts(
        elements.filter(
            (F.col("elem_name") == REVENUES) & (F.lower("unit_ref") == USD_UNIT)
        )
    )
    axis_key = ["filing_id", "period_start", "period_end", "axis"]
    members = (
        attach(revenues, segments, ["filing_id", "context_ref"])
        .groupBy(*axis_key, "axis_member")
        .agg(F.min_by("amount", "pos").alias("amount"))
    )
    totals = members.groupBy(*axis_key).agg(F.sum("amount").alias("total"))
    return attach(members, totals, axis_key).select(
        *members.columns, ratio("amount", "total").alias("axis_share")
    )
