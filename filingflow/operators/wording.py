"""Text analysis of filing documents: full-text search and year-over-year change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.functions.text import words
from filingflow.operators.documents import html_documents
from filingflow.operators.filings import (
    unpivot_report_pairs,
    pair_consecutive_annual_reports,
)
from filingflow.operators.keyed import attach
from filingflow.sources.rowwise import get_task_count
from filingflow.storage.scratch import materialize

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def search_documents(
    documents: DataFrame, searches: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` documents per search by BM25 score, breaking ties by lowest filing id.

    Documents are scanned once. Only query term counts and document lengths are shuffled.
    """
    query_terms = (
        searches.select("search_id", F.explode(words("search_text")).alias("word"))
        .withColumn("word", F.lower("word"))
        .distinct()
    )
    # Words that match no query term are aggregated into one row per document, with a null word.
    term_counts = materialize(
        html_documents(documents.dropna(subset=["html"]))
        .select("filing_id", words("visible_text").alias("words"))
        .withColumn("length", F.size("words"))
        .select("filing_id", "length", F.explode_outer("words").alias("written"))
        .join(
            query_terms.select("word").distinct(),
            F.lower("written") == F.col("word"),
            "left",
        )
        .groupBy("filing_id", "length", "word")
        .agg(F.count("*").alias("occurrences"))
    )
    doc_lengths = term_counts.select("filing_id", "length").distinct()
    num_docs, mean_length = doc_lengths.agg(F.count("*"), F.avg("length")).first()

    doc_freq = F.count("*")
    idf = term_counts.groupBy("word").agg(
        F.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    term_freq = F.col("occurrences")
    relative_length = F.try_divide("length", F.lit(mean_length).cast("double"))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    term_score = F.col("rarity") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    rank_window = Window.partitionBy("search_id").orderBy(
        F.round("score", 9).desc(), "filing_id"
    )
    return (
        attach(term_counts, query_terms.join(idf, "word"), ["word"])
        .groupBy("search_id", "filing_id")
        .agg(F.sum(term_score).alias("score"))
        .select(
            "search_id",
            F.row_number().over(rank_window).alias("place"),
            "filing_id",
            "score",
        )
        .filter(F.col("place") <= top_k)
    )


def compute_text_change(filings: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare the word counts of each annual report with those of the company's previous one.

    Both documents of a pair are co-located before tokenizing, so per-word rows are never shuffled.
    """
    docs_with_html = documents.dropna(subset=["html"])
    pairs = materialize(pair_consecutive_annual_reports(filings, docs_with_html))
    paired_reports = unpivot_report_pairs(pairs)
    report_html = docs_with_html.select(F.col("filing_id").alias("report_id"), "html")
    is_word = F.col("word").isNotNull()
    new = F.col("new")
    old = F.col("old")
    changes = (
        html_documents(report_html.join(paired_reports, "report_id", "left_semi"))
        .join(paired_reports, "report_id")
        .repartition(get_task_count(documents.sparkSession), "filing_id")
        .select(
            "filing_id", "is_new", F.explode_outer(words("visible_text")).alias("word")
        )
        .groupBy("filing_id", F.lower("word"))
        .agg(
            F.count_if(is_word & F.col("is_new")).alias("new"),
            F.count_if(is_word & ~F.col("is_new")).alias("old"),
        )
        .groupBy("filing_id")
        .agg(
            F.try_divide(F.sum(new * old), _l2_norm(new) * _l2_norm(old)).alias(
                "cosine"
            ),
            F.sum(new).alias("word_count"),
            F.count_if((new > 0) & (old == 0)).alias("new_words"),
            F.count_if((new == 0) & (old > 0)).alias("dropped_words"),
        )
    )
    return pairs.join(changes, "filing_id")


def _l2_norm(count: Column) -> Column:
    return F.sqrt(F.sum(count * count))
