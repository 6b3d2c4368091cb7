"""Extract filing headers: the document and company metadata in an XBRL instance."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions.concepts import HEADER_PATTERNS
from filingflow.functions.dates import parse_iso_date
from filingflow.functions.evaluation import evaluate_once
from filingflow.functions.text import extract_full_match, trim_to_null
from filingflow.operators.keyed import attach


def extract_filing_headers(elements: DataFrame) -> DataFrame:
    """Return one typed header per filing. Empty or unparseable fields are null (no fallback)."""
    normalized = elements.select(
        "filing_id", "pos", "elem_text", evaluate_once(name=F.lower("elem_name"))
    )
    matches = {
        field: F.col("name").contains(p.lower()) for field, p in HEADER_PATTERNS.items()
    }
    # Sort only header elements by filing. Placeholder rows retain filings that have none.
    candidates = normalized.filter(reduce(or_, matches.values())).unionByName(
        elements.select("filing_id").distinct(), allowMissingColumns=True
    )
    first_value_aggs = (
        F.min_by("elem_text", F.when(match, F.col("pos"))).alias(field)
        for field, match in matches.items()
    )
    return _cast_header_fields(candidates.groupBy("filing_id").agg(*first_value_aggs))


def with_headers(instances: DataFrame) -> DataFrame:
    """Add the typed header fields to parsed instances without a shuffle."""
    return _cast_header_fields(instances.select("*", "header.*"))


def attach_headers(facts: DataFrame, headers: DataFrame) -> DataFrame:
    """Left join facts to their filing's header."""
    return attach(facts, headers, ["filing_id"], "left")


def _cast_header_fields(df: DataFrame) -> DataFrame:
    flag = F.lower("amendment_flag")
    return df.withColumns(
        {name: trim_to_null(name) for name in HEADER_PATTERNS}
    ).withColumns(
        {
            "amendment_flag": F.when(flag.isin("true", "1"), True).when(
                flag.isin("false", "0"), False
            ),
            "fiscal_year": extract_full_match("fiscal_year", r"(\d{4})").cast("int"),
            "period_end": parse_iso_date("period_end"),
        }
    )
