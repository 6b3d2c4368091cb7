"""Helpers for identifying documents and joining operator results back to them.

Operators work on narrow tables that identify each document by ``key``, and join their results to
the full rows once, at the end. The key consists of the ``doc_id`` and a hash of the text. Rows that
match on both are one document and get the same result. Rows with different texts remain distinct
even if their ids are equal or null. Documents are ordered by key: by ``doc_id``, nulls first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm.columns import as_nullable


def document_key() -> Column:
    """Build the document key from the ``doc_id`` and ``text`` columns."""
    return F.struct(F.col("doc_id"), as_nullable(F.xxhash64("text")).alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, fields)
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def annotate(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` on the document key and add the columns from ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, or null if there is no match.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    packed = results.select(
        F.col("key").alias(key_col), F.struct(*results.columns).alias(result_col)
    )
    # Compute the key before the join so that the text is not shuffled if the caller drops it.
    joined = docs.withColumn(key_col, document_key()).join(packed, key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def deduplicate_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return one row per document whose ``key`` is not in ``excluded_keys``.

    Among duplicates, keep the row whose other columns sort first when cast to a string.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    tiebreaker = F.struct("*").dropFields("text").cast("string")
    return (
        docs.withColumns({key_col: document_key(), rank_col: tiebreaker})
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(excluded_keys.select(F.col("key").alias(key_col)), key_col, "left_anti")
        .drop(key_col, rank_col)
    )
