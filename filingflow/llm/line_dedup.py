"""Deduplicate repeated runs of lines using a suffix array, keeping the first occurrence.

Each document is encoded as a sequence of line ids. Suffixes that start with the same run form a
contiguous interval in the suffix array. The minimum longest common prefix (LCP) in an interval is
the maximal run shared by all its suffixes; the first occurrence is kept and the rest are removed.
Texts are shuffled once, to apply the deletions. All other steps use only a few numbers per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm.columns import has_words, let, hash128
from filingflow.llm.documents import annotate, document_key
from filingflow.llm.steps import stored_steps
from filingflow.llm.suffix_array import (
    doubling_depths,
    suffix_array,
    with_common_prefixes,
)
from filingflow.operators.keyed import attach
from filingflow.storage.scratch import materialize


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 20
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts earlier in the corpus.

    A run must have at least ``min_lines`` lines or be a single line of at least ``min_chars`` code
    points, so short lines that recur by chance are kept. Occurrences are ordered by ``doc_id``
    (nulls first), then by line number. Lines are split on line feeds and must match exactly. Blank
    lines are preserved but ignored when matching, and runs never cross document boundaries.

    Adds ``n_lines_removed`` and ``repeated_runs``, which lists each removed run's first ``line``
    (zero-based), ``n_lines`` and number of ``copies`` in the corpus. Null text stays null.
    Duplicate rows count as one document and are not matched against each other. Existing columns
    are preserved unless an added column has the same name.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    with stored_steps(docs.sparkSession, "line-dedup") as store:
        lines = store(_find_repeated_lines(store(_number_lines(docs, min_chars))))
        max_run_length = (
            lines.agg(F.max(F.col("end") - F.col("position"))).first()[0] or 0
        )
        depths = doubling_depths(max_run_length, min_lines)
        suffixes = suffix_array(lines.drop("key", "line"), depths, store)
        suffixes = store(with_common_prefixes(suffixes, depths, store))
        deletions = materialize(
            _collect_deletions(lines, _find_duplicate_runs(suffixes, depths, min_lines))
        )
    return annotate(docs, deletions, _build_deduplicated_columns)


def _number_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per non-blank line, with its ``position`` in corpus order."""

    def build_line_struct(text: Column, line_number: Column) -> Column:
        is_long = (F.length(text) >= min_chars).alias("is_long")
        content_hash = hash128(text).alias("content")
        return F.when(
            has_words(text), F.struct(line_number.alias("line"), content_hash, is_long)
        )

    line_structs = F.array_compact(
        F.transform(F.split("text", "\n"), build_line_struct)
    )
    return (
        docs.select(document_key().alias("key"), line_structs.alias("lines"))
        .distinct()
        .orderBy("key")
        .select("key", F.inline_outer("lines"))
        .withColumn("position", F.monotonically_increasing_id())
        .dropna(subset=["line"])
    )


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return repeated lines as sequences of ids. A repeated run cannot span a unique line."""
    line_ids = (
        lines.groupBy("content")
        .agg(F.min("position").alias("symbol"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
        .drop("count")
    )
    doc_window = Window.partitionBy("key").orderBy("position")
    return (
        attach(lines, line_ids, ["content"])
        .withColumn("stretch", F.col("position") - F.row_number().over(doc_window))
        .withColumn(
            "end", F.max("position").over(Window.partitionBy("key", "stretch")) + 1
        )
        .drop("content", "stretch")
    )


def _find_duplicate_runs(
    suffixes: DataFrame, depths: Sequence[int], min_lines: int
) -> DataFrame:
    """Return all but the earliest suffix of each LCP interval, with the shared run's length.

    Intervals are computed for prefixes of ``min_lines`` lines and for single long lines.
    """
    position = F.col("position")
    min_length = F.col("needed")
    min_lengths = F.when(F.col("is_long"), F.lit(sorted({1, min_lines}))).otherwise(
        F.lit([min_lines])
    )
    level = F.when(min_length == 1, 0).otherwise(depths.index(min_lines))
    members = (
        suffixes.withColumn("needed", F.explode(min_lengths))
        .filter(F.col("end") - position >= min_length)
        .withColumn("interval", F.get("ranks", level))
    )
    min_lcp = F.min(F.when(F.col("lcp") >= min_length, F.col("lcp")))
    intervals = members.groupBy("needed", "interval").agg(
        F.min(position).alias("original"),
        F.when(min_lcp < min_lines, 1).otherwise(min_lcp).alias("n_lines"),
        F.count("*").alias("copies"),
    )
    return (
        attach(members, intervals.dropna(), ["needed", "interval"])
        .filter(position > F.col("original"))
        .groupBy("position")
        .agg(F.max("n_lines").alias("n_lines"), F.min("copies").alias("copies"))
    )


def _collect_deletions(lines: DataFrame, duplicate_runs: DataFrame) -> DataFrame:
    """Aggregate each document's lines to delete and its duplicate runs, omitting nested runs."""
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_end = F.col("position") + F.col("n_lines")
    previous_max_end = F.col("reached")
    maximal_run = F.when(
        run_end > previous_max_end, F.struct("line", "n_lines", "copies")
    )
    return (
        lines.join(duplicate_runs, "position", "left")
        .withColumn(
            "reached", F.coalesce(F.max(run_end).over(preceding_window), F.lit(0))
        )
        .filter(F.greatest(run_end, previous_max_end) > F.col("position"))
        .groupBy("key")
        .agg(
            F.collect_list("line").alias("lines"),
            F.sort_array(F.collect_list(maximal_run)).alias("runs"),
        )
    )


def _build_deduplicated_columns(found: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), found["lines"]
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    return {
        "text": F.when(found.isNull(), F.col("text")).otherwise(
            let(F.split("text", "\n"), join_remaining_lines)
        ),
        "n_lines_removed": F.coalesce(F.array_size(found["lines"]), F.lit(0)),
        "repeated_runs": F.coalesce(found["runs"], F.array()),
    }
