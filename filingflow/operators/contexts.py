"""XBRL contexts: the reporting periods and business segments that facts reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions.dates import parse_iso_date

_DATE_COLUMN_MAP = {
    "_instant": "instant_text",
    "context_start": "start_text",
    "_end": "end_text",
}

DATE_TEXT_COLUMNS = tuple(_DATE_COLUMN_MAP.values())


def with_period(df: DataFrame) -> DataFrame:
    """Replace a context's three date strings with typed period columns.

    ``period_date`` and ``context_end`` are the instant, falling back to the start and end date
    respectively. ``context_start`` is the start date. ``period_kind`` is ``instant``, ``duration``
    or ``other``.
    """
    dates = {
        name: parse_iso_date(text_col) for name, text_col in _DATE_COLUMN_MAP.items()
    }
    return _period_from_dates(df.withColumns(dates).drop(*DATE_TEXT_COLUMNS))


def filing_contexts(contexts: DataFrame) -> DataFrame:
    """Deduplicate contexts by filing and context id, keeping the first, and parse their periods."""
    attributes = {
        name: parse_iso_date(text_col) for name, text_col in _DATE_COLUMN_MAP.items()
    } | {
        "dim_count": F.coalesce(F.array_size("dims"), F.lit(0)),
        "dims": F.col("dims"),
    }
    # Aggregate each column separately so that Spark can prune the unused ones.
    deduplicated = (
        contexts.dropna(subset=["context_id"])
        .groupBy("filing_id", "context_id")
        .agg(
            *(F.min_by(value, "pos").alias(name) for name, value in attributes.items())
        )
    )
    return _period_from_dates(deduplicated).select(
        "filing_id",
        "context_id",
        "period_kind",
        "period_date",
        "context_end",
        "dim_count",
        "dims",
    )


def resolve_contexts(facts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Join facts to ``filing_contexts`` rows. Unmatched facts get the reason ``no_context``.

    Each join key holds at most one XBRL instance's facts, so the contexts' partitioning is reusable.
    """
    context_lookup = contexts.withColumnRenamed("context_id", "context_ref").withColumn(
        "_found", F.lit(1)
    )
    return (
        facts.join(context_lookup, ["filing_id", "context_ref"], "left")
        .withColumn("reason", F.when(F.col("_found").isNull(), "no_context"))
        .drop("_found")
    )


def _period_from_dates(df: DataFrame) -> DataFrame:
    instant, start, end = map(F.col, _DATE_COLUMN_MAP)
    kind = (
        F.when(instant.isNotNull(), "instant")
        .when(start <= end, "duration")
        .otherwise("other")
    )
    return df.withColumns(
        {
            "period_kind": kind,
            "period_date": F.coalesce(instant, start),
            "context_end": F.coalesce(instant, end),
        }
    ).drop("_instant", "_end")
