"""Queries that run each corpus operator with standard settings on a full table from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm.chat import format_chats
from filingflow.llm.columns import or_empty
from filingflow.llm.decontamination import flag_contamination
from filingflow.llm.extraction import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from filingflow.llm.fingerprints import with_fingerprints
from filingflow.llm.jaccard import assign_near_duplicate_components
from filingflow.llm.line_dedup import remove_repeated_lines
from filingflow.llm.mixing import mix_sources
from filingflow.llm.quality import fit_line_model, score_quality
from filingflow.llm.shingle_sets import JaccardRule
from filingflow.llm.substring_dedup import remove_repeated_substrings
from filingflow.llm.tables import read_corpus
from filingflow.llm.warc import read_records, write_warc
from filingflow.storage.scratch import materialize, create_work_folder


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout set used to evaluate the quality model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained without the ``held_out`` labels."""
    docs = read_corpus(spark, folder, "documents")
    model = fit_line_model(
        docs, read_corpus(spark, folder, "labels").filter(~is_held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(read_corpus(spark, folder, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines_removed", "repeated_runs")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains benchmark passages and list the matching item ids."""
    docs, benchmark = (
        read_corpus(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's Merkle tree and root hash for comparing corpus versions."""
    trees = with_fingerprints(read_corpus(spark, folder, "documents"))
    return trees.select("doc_id", "fingerprint", "tree")


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations for training, excluding any that are a prefix of another."""
    return format_chats(read_corpus(spark, folder, "conversations"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus to balance its sources, using its total token count as the budget."""
    return mix_sources(read_corpus(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through a WARC archive and return record types and payload metadata."""
    with create_work_folder(spark, "archive") as archive_dir:
        index = write_warc(read_corpus(spark, folder, "pages"), str(archive_dir))
        records = materialize(
            read_records(index, str(archive_dir)).select(
                "page_id",
                "record_type",
                F.coalesce("refers_to_record", "record_id").alias("response"),
                F.octet_length("payload").cast("long").alias("payload_bytes"),
                "payload_digest",
            )
        )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit).withColumnRenamed("page_id", "holder")
    return (
        records.select("page_id", "record_type", "response")
        .join(responses.drop("record_type"), "response", "left")
        .withColumn("refers_to", F.when(is_revisit, F.col("holder")))
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using token weights fitted on pages with article markup."""
    pages = read_corpus(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_token_weights(label_by_markup(pages)))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing repeated substrings of at least 400 bytes."""
    n_bytes = F.octet_length(or_empty("text")).cast("long")
    return remove_repeated_substrings(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign near-duplicate components using 3-word shingles and a Jaccard threshold of 0.9."""
    rule = JaccardRule(shingle_words=3, threshold=0.9)
    components = assign_near_duplicate_components(
        read_corpus(spark, folder, "documents"), rule
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")
