"""Reconcile the figures printed in a filing's document with the amounts tagged in its instance."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.functions.numbers import AMOUNT_TYPE
from filingflow.operators.keyed import attach
from filingflow.session import configured
from filingflow.storage.scratch import materialize

# Tables print their figures in units, thousands or millions.
SCALES = (1, 1000, 1_000_000)

# A printed figure has at most 18 integer digits, which leaves room to scale it without rounding.
_FIGURE_TYPE = "decimal(24,6)"

_RUNTIME_FILTER_SETTINGS = {
    # Join rows already partitioned by filing on (filing_id, size) without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Spark's runtime Bloom filter on filing IDs has a fixed size, so it suits tables of any size.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": str(sys.maxsize),
}


def tie_out(cells: DataFrame, reports: DataFrame) -> DataFrame:
    """Mark each non-zero printed figure as ``tied`` if it matches an amount its filing reports.

    Signs are ignored, and the smallest matching scale is used. With several ``matches``, the one
    with the latest period is returned, with ties broken by concept name. Without a match,
    ``status`` is ``no_facts`` if the filing reports no amounts, and ``unmatched`` otherwise.
    """
    numeric_cells = materialize(cells.dropna(subset=["amount"]).drop("cell_text"))
    # Drop zeros after materializing, because Spark only builds a Bloom filter from a filtered scan.
    figures = numeric_cells.filter(F.col("amount") != 0)
    magnitude = F.abs("amount").cast(_FIGURE_TYPE) * F.col("scale_factor")
    scaled = figures.withColumn("scale_factor", F.explode(F.lit(list(SCALES))))
    scaled = scaled.withColumn("size", magnitude.cast(AMOUNT_TYPE))
    tagged = _aggregate_tagged_magnitudes(
        reports, figures.select("filing_id"), scaled.select("filing_id", "size")
    )
    match = F.when(F.isnotnull("matches"), F.struct("scale_factor", "matches", "fact"))
    best_matches = (
        attach(scaled, tagged, ["filing_id", "size"], "left")
        .groupBy(*figures.columns)
        .agg(F.min(match).alias("match"))
    )
    filings_with_facts = tagged.select(
        "filing_id", F.lit("unmatched").alias("status")
    ).distinct()
    status = F.coalesce(
        F.when(F.isnotnull("match"), "tied"), "status", F.lit("no_facts")
    )
    return attach(best_matches, filings_with_facts, ["filing_id"], "left").select(
        *figures.columns,
        status.alias("status"),
        "match.scale_factor",
        F.coalesce("match.matches", F.lit(0)).alias("matches"),
        "match.fact.concept",
        "match.fact.period_end",
    )


def _aggregate_tagged_magnitudes(
    reports: DataFrame, filings: DataFrame, printed_magnitudes: DataFrame
) -> DataFrame:
    """Return each magnitude (``size``) that ``filings`` report, with ``matches`` and best ``fact``.

    Magnitudes absent from ``printed_magnitudes`` keep only ``filing_id``, to show that the filing
    has facts. One sort of ``reports`` is reused by the IN subquery, the aggregation and the final
    join.
    """
    best_fact = F.min(
        F.struct(-F.unix_date("period_end"), "concept", "period_end")
    ).alias("fact")
    is_printed = F.struct("filing_id", "size").isin(printed_magnitudes.hint("merge"))
    match = F.when(F.col("printed"), F.struct("size", "matches", "fact"))
    tagged = (
        reports.withColumn("size", F.abs("amount"))
        .withColumn("printed", is_printed)
        .groupBy("filing_id", "size")
        .agg(
            F.count("*").alias("matches"),
            best_fact,
            F.bool_or("printed").alias("printed"),
        )
        .join(filings.hint("merge"), "filing_id", "left_semi")
        .select("filing_id", match.alias("found"))
    )
    with configured(reports.sparkSession, _RUNTIME_FILTER_SETTINGS):
        return materialize(tagged).select("filing_id", "found.*")
