"""Tests for Merkle tree fingerprints, checked against a hashlib reference implementation."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from filingflow.llm.__main__ import main
from filingflow.llm.fingerprints import (
    first_changed_paragraph,
    tree_similarity,
    locate_edits,
    merkle_tree,
    with_fingerprints,
)
from filingflow.llm.tables import read_corpus
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import collect_multiset, documents, prose


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def sentences(paragraph):
    return re.split(r"(?<=[.!?]) ", paragraph)


def root(text):
    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(digest(*map(digest, sentences(paragraph))))
        if not paragraph or sections[-1][-1] < "4":
            sections.append([])
    return digest(*(digest(*section) for section in sections if section))


def dice_coefficient(left, right):
    left_set, right_set = (
        {s for p in t.split("\n") for s in sentences(p)} for t in (left, right)
    )
    return 2 * len(left_set & right_set) / (len(left_set) + len(right_set))


def find_first_differing_line(left, right):
    common_prefix = os.path.commonprefix([left.split("\n"), right.split("\n")])
    return None if left == right else len(common_prefix)


def test_root_hashes_match_hashlib_and_are_unique_per_text(spark):
    long_text = "\n".join(f"Line {n}. And more" for n in range(30_000))
    texts = [
        "",
        " ",
        "\n",
        "a. b",
        "a.  b",
        "a.\nb",
        "a. b\n",
        "a. b ",
        "a\r\n\né😀",
        long_text,
    ]
    records = [*enumerate(texts), (None, None), (3, "a. b")]
    result_df = with_fingerprints(documents(spark, records))
    fingerprints = collect_multiset(result_df.drop("tree"), "doc_id", "fingerprint")
    assert fingerprints == Counter((doc_id, root(text)) for doc_id, text in records)
    assert len({fingerprint for _, fingerprint in fingerprints}) == len(texts)


def test_similarity_and_first_changed_paragraph_match_reference(spark):
    rng = Random(1)
    lines = [prose(rng, 16) for _ in range(25)]
    variants = [lines[:n] for n in range(26)]
    variants += [[*lines[:n], "New.", *lines[n:]] for n in range(26)]
    pairs = [("\n".join(lines), "\n".join(variant)) for variant in variants]
    pairs += [pair[::-1] for pair in pairs]
    trees_df = make_df(spark, "a string, b string", pairs).withColumns(
        {"one": merkle_tree("a"), "other": merkle_tree("b")}
    )
    tree_cols = F.col("one"), F.col("other")
    result_df = trees_df.withColumns(
        {
            "near": tree_similarity(*tree_cols),
            "edit": first_changed_paragraph(*tree_cols),
        }
    )
    expected = [
        (*pair, dice_coefficient(*pair), find_first_differing_line(*pair))
        for pair in pairs
    ]
    assert_same_rows(rows(result_df, "a", "b", "near", "edit"), expected)


def test_locates_edits_by_paragraph(spark):
    rng = Random(2)
    lines = [prose(rng, 8) for _ in range(40)]
    edited = [
        "Inserted.",
        *lines[:20],
        "Changed.",
        *lines[21:35],
        *lines[36:],
        lines[3],
    ]
    text = "\n".join(lines)
    old = [(1, text), (1, text), (2, text), (3, "Gone."), (5, text), (None, "a")]
    new = [
        (1, "\n".join(edited)),
        (2, text),
        (4, None),
        (5, "\n".join(lines[::-1])),
        (None, "b"),
    ]
    versions = [with_fingerprints(documents(spark, records)) for records in (old, new)]
    assert rows(locate_edits(*versions), "doc_id", "change", "paragraph") == [
        (1, "added", 0),
        (1, "added", 21),
        (1, "added", 40),
        (1, "removed", 20),
        (1, "removed", 35),
        (3, "removed", 0),
        (4, "added", 0),
    ]
    assert locate_edits(*(version.limit(0) for version in versions)).isEmpty()


def test_cli_writes_fingerprints_for_sample_documents(spark, sample_folder, tmp_path):
    main(
        [
            "document_fingerprints",
            "--tables",
            sample_folder,
            "--output",
            str(tmp_path / "trees"),
        ]
    )
    actual = rows(spark.read.parquet(str(tmp_path / "trees")), "doc_id", "fingerprint")
    records = rows(read_corpus(spark, sample_folder, "documents"), "doc_id", "text")
    assert actual == [(doc_id, root(text)) for doc_id, text in records]
