"""Word shingle sets and their prefixes under several global orderings, for prefix filtering.

Each ordering sorts rarer shingles first and uses its own hash to break ties between shingles of
similar frequency. This requires the corpus-wide frequency of every shingle, but one row per shingle
would be many times larger than the input. Instead, texts are hash-partitioned into blocks. Each
block sends its distinct shingles and their counts as one packed row per aggregation bucket, and
receives a one-byte log frequency for each shingle. A shingle that appears in every document
therefore adds only one entry per block to its bucket.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingflow.llm.arrays import (
    pack,
    mix64,
    split_words,
    lengths_to_offsets,
    slice_texts,
    unpack,
)
from filingflow.llm.columns import or_empty
from filingflow.llm.documents import document_key

# Per-document overhead, excluding the text, used when sizing blocks.
_DOCUMENT_BYTES = 200
_HALF_HASH_BITS = np.uint64(32)
_RANKED_SCHEMA = (
    "n_shingles bigint, skipped bigint, digest binary, shingles array<bigint>, "
    "prefixes array<array<bigint>>"
)


@dataclass(frozen=True)
class JaccardRule:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, or all words of a shorter text. Text is split
    on ASCII whitespace and only A-Z is lowercased. Shingles are compared by their 64-bit hashes.

    The other settings only affect performance. More ``orders`` leave fewer candidates to verify. A
    task processes about ``block_bytes`` of text at a time and needs about 20 times that in memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        int_settings = self.shingle_words, self.orders, self.block_bytes
        if min(int_settings) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"{self} is out of range")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid floating-point error in comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)


def shingle_hashes(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_words`` words."""
    shingle_sets = []
    for batch in slice_texts(texts):
        words, text_indices = split_words(pc.ascii_lower(batch))
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        ngram_hashes = [word_hashes[words.indices.to_numpy()]]
        for shift in range(1, shingle_words):
            ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][shift:])
        offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(batch))
        ).tolist()
        for begin, end in itertools.pairwise(offsets):
            extra_words = max(min(shingle_words, end - begin) - 1, 0)
            shingle_sets.append(
                _distinct(ngram_hashes[extra_words][begin : end - extra_words])
            )
    return shingle_sets


def rank_shingle_sets(docs: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return one row per document with its ``key``, a unique ``node`` ID and ``n_shingles``.

    Two matching sets share a prefix shingle under every ordering. Shingles unique to one document
    sort first and cannot be shared, so they are omitted from ``prefixes`` and only counted in
    ``skipped``. A document with empty prefixes cannot match any other. All other rows also include
    the full set of ``shingles`` and its ``digest``. Materialize the result before using it.
    """
    texts = docs.select(document_key().alias("key"), or_empty("text").alias("text"))
    doc_bytes = F.octet_length("text").cast("long") + _DOCUMENT_BYTES
    num_blocks = math.ceil(
        (texts.agg(F.sum(doc_bytes)).first()[0] or 1) / rule.block_bytes
    )
    blocks = (
        texts.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(num_blocks)))
        .repartition("block")
        .distinct()
        .groupBy("block")
    )
    log_freqs = (
        blocks.applyInArrow(
            lambda block: _bucket_block_shingles(block, rule.shingle_words, num_blocks),
            "block bigint, bucket bigint, shingles binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_log_frequencies, "block bigint, bucket bigint, rarities binary"
        )
    )
    ranked = blocks.cogroup(log_freqs.groupBy("block")).applyInArrow(
        lambda block, packed_log_freqs: _rank_block(block, packed_log_freqs, rule),
        StructType([texts.schema["key"], *StructType.fromDDL(_RANKED_SCHEMA)]),
    )
    return ranked.withColumn("node", F.monotonically_increasing_id())


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    return hashes[is_first]


def _bucket_block_shingles(
    block: pa.Table, shingle_words: int, num_buckets: int
) -> pa.Table:
    """Count a block's shingles and bucket them by high hash bits, emitting only the low bits.

    Shingles whose truncated hashes collide are counted together. This changes the orderings, but
    they remain consistent across documents.
    """
    shingle_sets = shingle_hashes(block["text"].combine_chunks(), shingle_words)
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    bucket_ids = (
        (shingles >> _HALF_HASH_BITS) * np.uint64(num_buckets) >> _HALF_HASH_BITS
    ).astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(bucket_starts, len(shingles))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "bucket": bucket_ids[bucket_starts],
            "shingles": pack(shingles.astype(np.uint32), offsets),
            "counts": pack(counts.astype(np.uint32), offsets),
        }
    )


def _compute_log_frequencies(bucket: pa.Table) -> pa.Table:
    """Compute ``ceil(log2(frequency))`` for each shingle in the bucket; 0 means it is unique."""
    shingles, offsets = unpack(bucket["shingles"], np.uint32)
    counts, _ = unpack(bucket["counts"], np.uint32)
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    log_freqs = np.ceil(np.log2(np.bincount(shingle_ids, counts))).astype(np.uint8)[
        shingle_ids
    ]
    return bucket.select(["block", "bucket"]).append_column(
        "rarities", pack(log_freqs, offsets)
    )


def _rank_block(
    block: pa.Table, packed_log_freqs: pa.Table, rule: JaccardRule
) -> pa.Table:
    shingle_sets = shingle_hashes(block["text"].combine_chunks(), rule.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    log_freqs, _ = unpack(packed_log_freqs.sort_by("bucket")["rarities"], np.uint8)
    doc_log_freqs = np.split(log_freqs[shingle_ids], np.cumsum(sizes[:-1]))
    skipped = sizes - [np.count_nonzero(freqs) for freqs in doc_log_freqs]
    prefix_lengths = (
        sizes + (-sizes * rule.ratio.numerator) // rule.ratio.denominator + 1
    )

    digests, doc_shingles, prefixes = ([None] * len(shingle_sets) for _ in range(3))
    for row in np.flatnonzero(skipped < np.minimum(prefix_lengths, sizes)):
        digests[row] = xxhash.xxh3_128_digest(shingle_sets[row].tobytes())
        doc_shingles[row] = shingle_sets[row].view(np.int64)
        orders = (
            _argsort_shingles(shingle_sets[row], doc_log_freqs[row], seed)
            for seed in range(rule.orders)
        )
        prefixes[row] = [
            doc_shingles[row][order[skipped[row] : prefix_lengths[row]]]
            for order in orders
        ]
    hash_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "key": block["key"],
            "n_shingles": sizes,
            "skipped": skipped,
            "digest": pa.array(digests, pa.binary()),
            "shingles": pa.array(doc_shingles, hash_list_type),
            "prefixes": pa.array(prefixes, pa.list_(hash_list_type)),
        }
    )


def _argsort_shingles(
    shingles: np.ndarray, log_freqs: np.ndarray, seed: int
) -> np.ndarray:
    """Return the indices that sort shingles by log frequency, breaking ties with a seeded hash."""
    tiebreakers = mix64(mix64(shingles + np.uint64(seed)))
    return np.lexsort((tiebreakers, log_freqs))
