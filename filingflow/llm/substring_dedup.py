"""Exact substring deduplication: remove long repeated byte strings using suffix sorting.

Only suffixes at repeated anchors are sorted, and there are just a few anchors per kilobyte. No
duplicates are missed, because equal windows have equal anchors (see ``anchored_pieces``). Steps:

1. Count the anchors across all texts. Only hashes are shuffled.
2. Extract the pieces around repeated anchors and deduplicate them.
3. Sort each anchor's pieces using hash comparisons to find their shared windows. An anchor with
   too many distinct pieces for one task is first split by its surrounding bytes.
4. Merge each document's repeated spans and remove them.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.llm.anchored_pieces import find_pieces, split_piece, find_shared_spans
from filingflow.llm.columns import let, or_empty
from filingflow.llm.documents import annotate, document_key
from filingflow.llm.steps import Store, stored_steps
from filingflow.operators.keyed import attach
from filingflow.sources.rowwise import expand_rows
from filingflow.storage.scratch import materialize

_PIECES_SCHEMA = (
    "begins array<bigint>, anchor bigint, lead int, piece_id binary, piece binary"
)

# Each split of a skewed anchor reduces its band width by this factor.
_SPLIT_FACTOR = 8


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, pieces_per_sort: int = 5000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte window that occurs more than once.

    Texts are compared as UTF-8 bytes, with null treated as empty. All occurrences are removed,
    including the first. They are detected on the original input and may overlap or fall within the
    same document, but never cross document boundaries.

    Adds ``removed_spans``, the ``begin`` and ``end`` of each maximal removed span, and ``kept``,
    the remaining bytes. ``kept`` is binary because a span boundary may split a character. Duplicate
    rows count as one document and do not match each other. Other columns pass through unless an
    added column replaces them. ``pieces_per_sort`` limits memory use without affecting the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = docs.select(document_key().alias("key"), _text_bytes().alias("text"))
    texts = texts.filter(F.octet_length("text") >= length)
    with stored_steps(docs.sparkSession, "substring-dedup") as store:
        repeated_anchors = store(
            _find_repeated_anchors(store(_count_anchors(texts, length)))
        )
        pieces = store(
            _extract_pieces(
                texts.dropDuplicates(["key"]).join(repeated_anchors, "key"), length
            )
        )
        spans = reduce(
            DataFrame.union,
            _find_repeated_spans(pieces, length, pieces_per_sort, store),
        )
        bounds = [
            F.sort_array(F.collect_list(name)).alias(name) for name in ("begin", "end")
        ]
        merged_spans = materialize(
            spans.groupBy("key").agg(let(F.struct(*bounds), _merge_spans).alias("runs"))
        )
    return annotate(docs, merged_spans, _build_deduplicated_columns)


def _text_bytes() -> Column:
    return or_empty("text").cast("binary")


def _count_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's distinct ``anchor`` hashes with the ``count`` of pieces for each."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor_counts = [
                (row, *np.unique(pieces.anchors, return_counts=True))
                for row, text in enumerate(batch["text"])
                for pieces in find_pieces(text.as_py(), length)
            ]
            if anchor_counts:
                row_indices, anchors, counts = zip(*anchor_counts)
                keys = batch["key"].take(
                    np.repeat(row_indices, list(map(len, anchors)))
                )
                columns = [keys, np.concatenate(anchors), np.concatenate(counts)]
                yield pa.record_batch(columns, ["key", "anchor", "count"])

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        count_partition, f"key {key_type}, anchor bigint, count bigint"
    )


def _find_repeated_anchors(anchors: DataFrame) -> DataFrame:
    totals = anchors.groupBy("anchor").agg(F.sum("count").alias("total"))
    repeated_anchors = attach(
        anchors, totals.filter(F.col("total") > 1), ["anchor"], "left_semi"
    )
    return repeated_anchors.groupBy("key").agg(F.collect_set("anchor").alias("anchors"))


def _piece_id(piece: bytes) -> bytes:
    return hashlib.blake2b(piece, digest_size=16).digest()


def _extract_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Extract each document's distinct pieces at the given anchors, with all start offsets."""

    def extract(text: bytes, anchors: list[int]) -> Iterator[tuple]:
        anchor_set = set(anchors)
        for pieces in find_pieces(text, length):
            offsets_by_piece = defaultdict(list)
            for begin, end, lead, anchor in zip(
                *(column.tolist() for column in pieces)
            ):
                if anchor in anchor_set:
                    offsets_by_piece[anchor, lead, text[begin:end]].append(begin)
            for (anchor, lead, piece), begins in offsets_by_piece.items():
                yield begins, anchor, lead, _piece_id(piece), piece

    return expand_rows(texts, ["text", "anchors"], extract, _PIECES_SCHEMA)


def _find_repeated_spans(
    pieces: DataFrame, length: int, pieces_per_sort: int, store: Store
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``key``, ``begin`` and ``end``, plus one per round of skew splitting.

    At a width of 1, all pieces of an anchor are the same window, so no skewed anchors remain.
    """
    width = length
    while True:
        anchor_sizes = store(
            pieces.groupBy("anchor").agg(F.count_distinct("piece_id").alias("size"))
        )
        total_size, max_size = anchor_sizes.agg(F.sum("size"), F.max("size")).first()
        num_buckets = math.ceil((total_size or 1) / pieces_per_sort)
        if width == 1 or (max_size or 0) <= pieces_per_sort:
            yield _find_spans_by_sorting(pieces, length, num_buckets, store)
            return
        skewed = anchor_sizes.filter(F.col("size") > pieces_per_sort)
        yield _find_spans_by_sorting(
            pieces.join(skewed, "anchor", "left_anti"), length, num_buckets, store
        )
        width = math.ceil(width / _SPLIT_FACTOR)
        pieces = store(
            _split_pieces(pieces.join(skewed, "anchor", "left_semi"), length, width)
        )


def _split_pieces(pieces: DataFrame, length: int, width: int) -> DataFrame:
    def split_row(begins: list[int], lead: int, piece: bytes) -> Iterator[tuple]:
        for offset, part, part_lead, core in split_piece(piece, lead, length, width):
            anchor = int.from_bytes(_piece_id(core)[:8], signed=True)
            yield [begin + offset for begin in begins], anchor, part_lead, _piece_id(
                part
            ), part

    input_cols = ["begins", "lead", "piece"]
    return expand_rows(
        pieces.select("key", *input_cols), input_cols, split_row, _PIECES_SCHEMA
    )


def _find_spans_by_sorting(
    pieces: DataFrame, length: int, num_buckets: int, store: Store
) -> DataFrame:
    """Find the repeated spans in the pieces. A piece with multiple copies is repeated in full."""

    def find_bucket_spans(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("anchor")
        contents = bucket["piece"].to_pylist()
        leads = bucket["lead"].to_numpy()
        anchors = bucket["anchor"].to_numpy()
        begins, ends = find_shared_spans(contents, leads, anchors, length)
        is_duplicate = bucket["copies"].to_numpy() > 1
        begins = np.where(is_duplicate, 0, begins)
        ends = np.where(is_duplicate, list(map(len, contents)), ends)
        spans = pa.table([bucket["piece_id"], begins, ends], ["piece_id", "from", "to"])
        return spans.filter(begins < ends)

    shared_spans = store(
        pieces.groupBy("anchor", "lead", "piece_id", "piece")
        .agg(F.sum(F.size("begins")).alias("copies"))
        .groupBy(F.pmod("anchor", F.lit(num_buckets)))
        .applyInArrow(find_bucket_spans, "piece_id binary, from bigint, to bigint")
    )
    bounds = F.struct(
        F.transform("begins", lambda offset: offset + F.col("from")).alias("begin"),
        F.transform("begins", lambda offset: offset + F.col("to")).alias("end"),
    )
    # In periodic text a piece starts every few bytes, so merge its spans before exploding them.
    return (
        pieces.select("key", "piece_id", "begins")
        .join(shared_spans, "piece_id")
        .select("key", F.inline(let(bounds, _merge_spans)))
    )


def _merge_spans(bounds: Column) -> Column:
    """Merge overlapping or adjacent spans, given sorted arrays of their begin and end offsets."""
    begins, ends = bounds["begin"], bounds["end"]
    merged_begins = F.filter(
        begins, lambda b, i: F.coalesce(b > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda e, i: F.coalesce(e < F.get(begins, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_begins,
        merged_ends,
        lambda b, e: F.struct(b.alias("begin"), e.alias("end")),
    )


def _build_deduplicated_columns(found: Column) -> dict[str, Column]:
    spans = found["runs"]

    def remove_spans(text: Column) -> Column:
        begins = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["begin"], F.octet_length(text).cast("long"))
        gaps = F.zip_with(
            begins, ends, lambda b, e: F.substring(text, b + 1, e - b).cast("string")
        )
        return F.array_join(gaps, "").cast("binary")

    return {
        "removed_spans": F.coalesce(spans, F.array()),
        "kept": F.when(found.isNull(), _text_bytes()).otherwise(
            let(_text_bytes(), remove_spans)
        ),
    }
