"""Data quality checks: consistency of loaded filings internally, with the feed and over time."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions.concepts import BALANCE_SHEET
from filingflow.functions.dates import parse_iso_date
from filingflow.functions.numbers import is_number
from filingflow.functions.positions import count_positions, position_block
from filingflow.functions.text import normalize_text, trim_to_null
from filingflow.operators.amounts import (
    MEASURE_KEY,
    balance_sheet_amounts,
    numeric_facts,
)
from filingflow.operators.contexts import DATE_TEXT_COLUMNS
from filingflow.operators.keyed import attach, prefilter_groups
from filingflow.operators.ordered import contains_rank, compute_value_ranks
from filingflow.storage.scratch import materialize


def compute_instance_quality(elements: DataFrame, contexts: DataFrame) -> DataFrame:
    """Count each filing's duplicate rows, dangling and unused contexts, and unparseable values.

    Both raw tables are unioned and aggregated by position, then by context ID, then by filing,
    which matches facts to contexts without a join.
    """
    is_bad_number = F.col("unit_ref").isNotNull() & ~is_number(
        trim_to_null("elem_text")
    )
    has_bad_date = reduce(
        or_,
        (
            F.isnotnull(name) & parse_iso_date(name).isNull()
            for name in DATE_TEXT_COLUMNS
        ),
    )
    combined = elements.select(
        "filing_id",
        F.col("context_ref").alias("context_id"),
        F.lit(False).alias("is_context"),
        "pos",
        is_bad_number.alias("is_bad"),
    ).union(
        contexts.select("filing_id", "context_id", F.lit(True), "pos", has_bad_date)
    )

    is_context = F.col("is_context")
    has_context_id = F.isnotnull("context_id")
    use_count = F.col("uses")
    definition_count = F.col("definitions")
    return (
        combined.groupBy("filing_id", "context_id", "is_context", position_block())
        .agg(
            F.count("*").alias("loaded"),
            count_positions().alias("distinct"),
            count_positions(F.col("is_bad")).alias("bad"),
        )
        .groupBy("filing_id", "context_id")
        .agg(
            F.sum(F.col("loaded") - F.col("distinct")).alias("repeated_rows"),
            _sum_if(~is_context & has_context_id, "distinct").alias("uses"),
            _sum_if(is_context & has_context_id, "distinct").alias("definitions"),
            _sum_if(~is_context & has_context_id, "bad").alias("bad_numbers"),
            _sum_if(is_context, "bad").alias("bad_dates"),
        )
        .groupBy("filing_id")
        .agg(
            F.sum("repeated_rows").alias("repeated_rows"),
            F.sum(use_count).alias("facts"),
            _sum_if(definition_count == 0, "uses").alias("dangling_facts"),
            F.sum("bad_numbers").alias("bad_numbers"),
            F.count_if((definition_count > 0) & (use_count == 0)).alias(
                "unused_contexts"
            ),
            F.count_if(definition_count > 1).alias("repeated_ids"),
            F.sum("bad_dates").alias("bad_dates"),
        )
    )


def find_conflicting_facts(elements: DataFrame) -> DataFrame:
    """Find facts that a filing reports more than once with different amounts."""
    fact_key = ["filing_id", "elem_name", "context_ref", "unit_ref"]
    text_hash = F.xxhash64("elem_text")
    candidates = prefilter_groups(
        elements.dropna(subset=fact_key), fact_key, F.min(text_hash) != F.max(text_hash)
    )
    return (
        numeric_facts(candidates)
        .groupBy(*fact_key, "amount")
        .agg(F.count_distinct("pos").alias("facts"), F.min("pos").alias("pos"))
        .groupBy(*fact_key)
        .agg(
            F.sum("facts").alias("facts"),
            F.count("*").alias("distinct_amounts"),
            F.min_by("amount", "pos").alias("first_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(F.col("distinct_amounts") > 1)
    )


def find_header_mismatches(filings: DataFrame, headers: DataFrame) -> DataFrame:
    """Find filings whose header and feed listing disagree, or where either one is missing."""

    def select_compared_fields(
        df: DataFrame, alias: str, form_col: str, period_col: str
    ) -> DataFrame:
        fields = F.struct(
            F.col(form_col).alias("form"),
            F.col("company_name").alias("name"),
            F.col(period_col).cast("string").alias("period"),
        )
        return df.select("filing_id", fields.alias(alias))

    def build_issue(
        name: str, condition: Column, listed_value: Column, header_value: Column
    ) -> Column:
        text_cols = listed_value.alias("listed_text"), header_value.alias("header_text")
        return F.when(condition, F.struct(F.lit(name).alias("issue"), *text_cols))

    def compare_field(name: str) -> Column:
        listed_value = F.col(f"listed.{name}")
        header_value = F.col(f"header.{name}")
        return build_issue(
            name,
            normalize_text(listed_value) != normalize_text(header_value),
            listed_value,
            header_value,
        )

    null_text = F.lit(None).cast("string")
    issues = F.array(
        build_issue("no_instance", F.isnull("header"), null_text, null_text),
        build_issue("not_listed", F.isnull("listed"), null_text, null_text),
        *map(compare_field, ("form", "name", "period")),
    )
    return (
        select_compared_fields(filings, "listed", "form_type", "period")
        .join(
            select_compared_fields(headers, "header", "doc_type", "period_end"),
            "filing_id",
            "full",
        )
        .select("filing_id", F.inline(issues))
        .dropna(subset=["issue"])
    )


def check_balance_sheets(reports: DataFrame) -> DataFrame:
    """Check that assets equal liabilities plus equity for each filing, unit and period end."""
    concept_amounts = (
        F.max(F.when(F.col("concept") == concept, F.col("amount"))).alias(name)
        for name, concept in BALANCE_SHEET.items()
    )
    difference = F.col("difference")
    status = F.when(difference == 0, "balanced").when(difference != 0, "unbalanced")
    return (
        balance_sheet_amounts(reports)
        .groupBy("filing_id", "unit", "period_end")
        .agg(*concept_amounts)
        .withColumn(
            "difference", F.col("assets") - F.col("liabilities") - F.col("equity")
        )
        .withColumn("status", status.otherwise("incomplete"))
    )


def find_suspected_scale_errors(
    reports: DataFrame, factor: int = 500, min_reports: int = 5
) -> DataFrame:
    """Find amounts at least ``factor`` times above or below the company's median for the concept.

    Such outliers suggest thousands reported as units. A series needs at least ``min_reports``
    non-zero reports. The exact median is computed only for series whose smallest and largest
    magnitudes are at least ``factor`` times apart.
    """
    series_key = ["cik", "concept", "unit", "is_instant"]
    magnitudes = materialize(
        reports.filter(F.col("amount") != 0).select(
            "filing_id", *MEASURE_KEY, "cik", "amount"
        )
    ).withColumns({"is_instant": F.col("span_days") == 0, "size": F.abs("amount")})
    magnitude = F.col("size")
    median = F.col("typical")
    is_candidate = (F.count("*") >= min_reports) & (
        F.max(magnitude) >= F.min(magnitude) * factor
    )
    candidates = materialize(prefilter_groups(magnitudes, series_key, is_candidate))
    medians = (
        compute_value_ranks(candidates, series_key, "size")
        .filter(
            (F.col("total") >= min_reports) & contains_rank(F.ceil(F.col("total") / 2))
        )
        .select(*series_key, magnitude.alias("typical"))
    )
    direction = F.when(magnitude >= median * factor, "high").when(
        magnitude * factor <= median, "low"
    )
    return (
        attach(candidates, medians, series_key)
        .select(
            "filing_id",
            *MEASURE_KEY,
            "cik",
            "amount",
            median,
            direction.alias("direction"),
        )
        .dropna(subset=["direction"])
    )


def _sum_if(condition: Column, value_col: str) -> Column:
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))
