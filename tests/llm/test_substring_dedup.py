"""Test substring deduplication against a brute-force count of every sliding byte window."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingflow.llm import queries
from filingflow.llm.anchored_pieces import find_pieces, split_piece
from filingflow.llm.substring_dedup import remove_repeated_substrings
from filingflow.llm.suffix_sort import sort_suffixes, symbol_matrix
from filingflow.llm.tables import read_corpus
from tests.comparing import rows
from tests.llm.corpus import collect_multiset, documents, prose

SHORT_BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=9).map(bytes)


def brute_force(records, length):
    """Yield the expected ``doc_id``, removed spans and remaining bytes for each record."""
    texts = {record: (record[1] or "").encode() for record in records}
    starts = {record: range(len(text) - length + 1) for record, text in texts.items()}
    counts = Counter(
        hash(texts[r][pos : pos + length]) for r in texts for pos in starts[r]
    )
    for record in records:
        text, mask = texts[record], bytearray(len(texts[record]))
        for pos in starts[record]:
            if counts[hash(text[pos : pos + length])] > 1:
                mask[pos : pos + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield record[0], spans, bytes(
            byte for byte, masked in zip(text, mask) if not masked
        )


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), SHORT_BYTE_STRINGS), max_size=40))
def test_suffix_sort_matches_lexicographic_order(entries):
    entries.sort(key=lambda entry: entry[0])
    groups = np.array([group for group, _ in entries])
    order, lcps = sort_suffixes(
        symbol_matrix([suffix for _, suffix in entries]), groups
    )
    assert order.tolist() == sorted(range(len(entries)), key=entries.__getitem__)
    ordered = sorted(entries)
    for (group, suffix), (prev_group, prev), lcp in zip(
        ordered, [(-1, b""), *ordered], lcps
    ):
        assert lcp == (
            len(os.path.commonprefix([suffix, prev])) if group == prev_group else -1
        )


def test_hash_collisions_are_detected_and_retried_with_next_base():
    # With base 1 the hash ignores byte order, which forces a collision.
    matrix = symbol_matrix([b"baccca", b"abcccb"])
    groups = np.zeros(2)
    with pytest.raises(ArithmeticError):
        sort_suffixes(matrix, groups, bases=[1])
    order, lcps = sort_suffixes(matrix, groups, bases=[1, 257])
    assert (order.tolist(), lcps.tolist()) == ([1, 0], [-1, 0])


@settings(database=None, deadline=None)
@given(
    st.text("ab", max_size=80).map(str.encode), st.integers(1, 12), st.integers(1, 6)
)
def test_equal_windows_get_equal_anchors_at_any_width(text, length, width):
    window_keys, starts = {}, []
    for pieces in find_pieces(text, length):
        for begin, end, lead, anchor in zip(*pieces):
            for shift, part, part_lead, core in split_piece(
                text[begin:end], lead, length, width
            ):
                for pos in range(len(part) - length + 1):
                    key = anchor, core, part_lead - pos
                    assert window_keys.setdefault(part[pos : pos + length], key) == key
                    starts.append(begin + shift + pos)
    assert sorted(starts) == list(range(len(text) - length + 1))


@pytest.mark.parametrize("pieces_per_sort", [5000, 12], ids=["roomy", "crowded"])
def test_dedup_matches_brute_force_on_random_rows(spark, pieces_per_sort):
    rng = Random(1)

    def make_noise():
        return "".join(rng.choices("abé", k=rng.randint(0, 40)))

    passage = prose(rng, 8)
    records = [
        (n, make_noise() + passage[: rng.randint(10, 40)] + make_noise())
        for n in range(120)
    ]
    result = remove_repeated_substrings(documents(spark, records), 24, pieces_per_sort)
    assert collect_multiset(result, "doc_id", "removed_spans", "kept") == Counter(
        brute_force(records, 24)
    )


def test_dedup_handles_edge_cases_and_length_threshold(spark):
    rng = Random(2)
    unique_text = rng.randbytes(100_000).hex()
    records = [
        (1, unique_text),
        (2, f"<{unique_text[65_300:65_700]}>"),
        (3, f"<{unique_text[1000:1399]}>"),
        (None, unique_text[-400:]),
        (4, "z" * 401),
        (5, "y" * 400),
        (6, "é😀 " * 30_000),
        (7, None),
        (8, ""),
        *[(9, prose(rng, 200))] * 2,
        (9, unique_text[5000:5400] + unique_text[9000:9400]),
    ]
    result = remove_repeated_substrings(documents(spark, records))
    assert collect_multiset(result, "doc_id", "removed_spans", "kept") == Counter(
        brute_force(records, 400)
    )


def test_dedup_matches_brute_force_on_sample_documents(spark, sample_folder):
    records = rows(read_corpus(spark, sample_folder, "documents"), "doc_id", "text")
    expected = []
    for doc_id, spans, remaining in brute_force(records, 400):
        num_removed = sum(end - begin for begin, end in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, num_removed + len(remaining), num_removed, len(spans), digest)
        )
    assert rows(queries.deduplicated_substrings(spark, sample_folder)) == expected
