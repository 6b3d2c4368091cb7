"""Concept usage statistics, including how much companies rely on custom concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions.concepts import is_custom, local_name
from filingflow.functions.numbers import is_number, ratio
from filingflow.functions.positions import count_positions, position_block
from filingflow.functions.text import trimmed
from filingflow.operators.facts import custom_facts
from filingflow.operators.filings import (
    unpivot_report_pairs,
    pair_consecutive_annual_reports,
)
from filingflow.operators.keyed import attach
from filingflow.storage.scratch import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14

# Limits the rank error of approximate quantiles to 0.1 percent of the group's row count.
_QUANTILE_ACCURACY = 1000


def select_custom_names(elements: DataFrame, *id_cols: str) -> DataFrame:
    """Select ``id_cols`` and the lower-cased ``local_name`` of each custom fact.

    The prefix is dropped because it differs between companies and changes when one is renamed.
    """
    name = F.lower(local_name("elem_name")).alias("local_name")
    return custom_facts(elements).select(*id_cols, name)


def count_facts(elements: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``facts`` and ``custom_facts`` by ``group_cols``, which must include ``filing_id``."""
    return (
        _filter_facts(elements)
        .groupBy(*group_cols, position_block())
        .agg(
            count_positions().alias("all"),
            count_positions(is_custom("elem_name")).alias("own"),
        )
        .groupBy(*group_cols)
        .agg(F.sum("all").alias("facts"), F.sum("own").alias("custom_facts"))
    )


def custom_fact_share(elements: DataFrame) -> DataFrame:
    """Return each company's fact counts, distinct custom concept count and custom fact share."""
    concept_count = F.count_distinct("xbrl").alias("custom_concepts")
    counts_by_company = custom_facts(elements).groupBy("cik").agg(concept_count)
    return (
        count_facts(elements, "cik", "filing_id")
        .groupBy("cik")
        .agg(
            F.count("*").alias("filings"),
            F.sum("facts").alias("facts"),
            F.sum("custom_facts").alias("custom_facts"),
        )
        .join(counts_by_company, "cik", "left")
        .fillna({"custom_concepts": 0})
        .withColumn("custom_share", ratio("custom_facts", "facts"))
    )


def concept_dictionary(elements: DataFrame) -> DataFrame:
    """Return every concept in use, with exact usage counts and its most frequent unit."""
    facts = _filter_facts(elements).withColumns(
        {"concept": F.lower("elem_name"), "unit": F.lower("unit_ref")}
    )
    is_numeric = is_number(trimmed("elem_text"))
    most_frequent_unit = F.min(
        F.when(F.isnotnull("unit"), F.struct(-F.col("facts"), "unit"))
    )["unit"]
    totals = [F.sum(name).alias(name) for name in ("facts", "numeric_facts")]
    concept_stats = (
        facts.groupBy("concept", "unit", "filing_id", position_block())
        .agg(
            count_positions().alias("facts"),
            count_positions(is_numeric).alias("numeric_facts"),
        )
        .groupBy("concept", "unit")
        .agg(*totals)
        .groupBy("concept")
        .agg(*totals, most_frequent_unit.alias("usual_unit"))
    )
    # Two narrow scans are cheaper than the row expansion needed for two distinct counts at once.
    for id_col, name in (("filing_id", "filings"), ("cik", "companies")):
        distinct_counts = facts.groupBy("concept").agg(
            F.count_distinct(id_col).alias(name)
        )
        concept_stats = concept_stats.join(distinct_counts, "concept")
    return concept_stats.withColumn("is_custom", is_custom("concept")).select(
        "concept",
        "is_custom",
        "facts",
        "filings",
        "companies",
        "numeric_facts",
        "usual_unit",
    )


def concept_churn(elements: DataFrame, filings: DataFrame) -> DataFrame:
    """Count custom concept names added, dropped and kept between consecutive annual reports."""
    pairs = materialize(pair_consecutive_annual_reports(filings, elements))
    unpivoted_pairs = unpivot_report_pairs(pairs)
    names = select_custom_names(elements, "filing_id").withColumnRenamed(
        "filing_id", "report_id"
    )
    in_current = F.col("new")
    in_previous = F.col("old")
    changes = (
        attach(names, unpivoted_pairs, ["report_id"])
        .groupBy("filing_id", "local_name")
        .agg(F.bool_or("is_new").alias("new"), F.bool_or(~F.col("is_new")).alias("old"))
        .groupBy("filing_id")
        .agg(
            F.count_if(in_current & ~in_previous).alias("added"),
            F.count_if(in_previous & ~in_current).alias("dropped"),
            F.count_if(in_previous & in_current).alias("kept"),
        )
    )
    changed_count = F.col("added") + F.col("dropped")
    return (
        pairs.join(changes, "filing_id", "left")
        .fillna(0)
        .withColumn("churn", ratio(changed_count, changed_count + F.col("kept")))
    )


def frequent_custom_concepts(
    elements: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return standardization candidates: names used by at least ``min_share`` of custom facts."""
    counts = (
        select_custom_names(elements, "filing_id", "pos")
        .groupBy("local_name", "filing_id", position_block())
        .agg(count_positions().alias("facts"))
        .groupBy("local_name")
        .agg(F.sum("facts").alias("facts"))
    )
    return counts.filter(
        F.col("facts") / counts.agg(F.sum("facts")).scalar() >= min_share
    )


def distinct_concept_estimates(elements: DataFrame, filings: DataFrame) -> DataFrame:
    """Estimate distinct counts of custom concepts and their companies by month, year and overall.

    HyperLogLog sketches are built once, by month, then merged for the yearly and overall counts.
    """
    months = filings.select(
        "filing_id", F.date_format("filed", "yyyy-MM").alias("month")
    )
    sketch_cols = {"concepts": "xbrl", "companies": "cik"}
    buckets = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (
        attach(custom_facts(elements), months, ["filing_id"])
        .groupBy("month")
        .agg(
            *(
                F.hll_sketch_agg(c, _SKETCH_BITS).alias(name)
                for name, c in sketch_cols.items()
            )
        )
        .withColumn("bucket", F.explode(buckets))
        .groupBy("bucket")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            )
        )
    )


def amount_quantile_estimates(reports: DataFrame) -> DataFrame:
    """Estimate amount quantiles per standard concept, unit, year and period length."""
    group_cols = ["concept", "unit", "report_year", "span_months"]
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        F.col("amount").cast("double"), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    # A month averages 30.4 days; integer operands prevent exact halves from being rounded down.
    span_months = F.round(F.col("span_days") * 10 / 304).cast("int")
    return (
        reports.filter(F.col("concept").startswith("us-gaap:"))
        .withColumns({"report_year": F.year("period_end"), "span_months": span_months})
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("amounts"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _filter_facts(elements: DataFrame) -> DataFrame:
    return elements.filter(F.col("context_ref").isNotNull())
