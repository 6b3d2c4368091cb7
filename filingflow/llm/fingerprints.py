"""Merkle tree fingerprints for detecting identical texts and locating edits.

The tree levels are root, sections, paragraphs and sentences. A paragraph ends at a line feed.
Sections use content-defined chunking: a section ends at a blank paragraph, or at a paragraph whose
digest meets the boundary condition (one in four on average). Inserting a paragraph therefore
changes its section without shifting other boundaries. All digests are SHA-256 in lowercase hex.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingflow.llm.columns import let, or_empty

# The split consumes exactly one space, so a paragraph can be reconstructed from its sentences.
_SENTENCE_BOUNDARY = r" (?<=[.!?] )"
_BLANK_PARAGRAPH_DIGEST = hashlib.sha256(
    hashlib.sha256(b"").hexdigest().encode()
).hexdigest()


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of the full text, treating null as empty.

    The result is a struct of the root ``digest`` and ``sections``. Each section has a ``digest``,
    the zero-based index of its ``first`` paragraph, and ``paragraphs``. Each paragraph has a
    ``digest`` and the digests of its ``sentences``.
    """
    paragraphs = F.transform(F.split(or_empty(text), "\n"), _build_paragraph_node)
    return let(
        let(paragraphs, _build_section_nodes),
        lambda sections: F.struct(
            _digest(sections["digest"]), sections.alias("sections")
        ),
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each ``text``, and its root digest as ``fingerprint``.

    Rows are processed independently, so duplicates are preserved. Other columns pass through,
    unless an added column has the same name.
    """
    return docs.withColumn("tree", merkle_tree("text")).withColumn(
        "fingerprint", F.col("tree.digest")
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient (0 to 1) of the two trees' distinct leaves."""

    def dice(pair: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(pair[0], pair[1]))
            / (F.size(pair[0]) + F.size(pair[1]))
        )

    same_root = left["digest"] == right["digest"]
    return F.when(same_root, 1.0).otherwise(
        let(F.array(_leaves(left), _leaves(right)), dice)
    )


def first_changed_paragraph(left: Column, right: Column) -> Column:
    """Return the index of the first paragraph that differs, or null if the texts are equal.

    Paragraphs are compared only within the first section that differs.
    """

    def find_in_section(index: Column) -> Column:
        left_node = F.get(left["sections"], index)
        right_node = F.get(right["sections"], index)
        offset = _first_difference(left_node["paragraphs"], right_node["paragraphs"])
        return F.coalesce(
            left_node["first"] + offset, left_node["first"], right_node["first"]
        )

    section_index = _first_difference(left["sections"], right["sections"])
    return F.when(
        left["digest"] != right["digest"], let(section_index, find_in_section)
    )


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the paragraphs ``removed`` from or ``added`` to each ``doc_id`` between two tables.

    Both inputs come from ``with_fingerprints``; the text is not required. Each output row has the
    ``doc_id``, the ``change``, and the ``section`` and ``paragraph`` indices in the version that
    contains the paragraph. Only trees with different roots are expanded, and within them only the
    unmatched sections. Moved paragraphs are not edits. A document present on only one side is
    reported as fully removed or added. Duplicate rows count once, and rows with a null id are
    dropped because they cannot be matched.
    """
    versions = [
        df.dropna(subset=["doc_id"])
        .select("doc_id", F.lit(change).alias("change"), "tree.digest", "tree.sections")
        .dropDuplicates(["doc_id", "digest"])
        for change, df in (("removed", old), ("added", new))
    ]
    roots = _find_unmatched_nodes(versions[0].union(versions[1]), "digest")
    sections = roots.select(
        "doc_id", "change", F.posexplode("sections").alias("section", "node")
    )
    section_key = ["doc_id", "change", "section"]
    paragraphs = (
        _find_unmatched_nodes(sections.select(*section_key, "node.*"), "section")
        .select(
            *section_key,
            "first",
            F.posexplode("paragraphs.digest").alias("offset", "digest"),
        )
        .withColumn("paragraph", F.col("first") + F.col("offset"))
    )
    return _find_unmatched_nodes(paragraphs, "paragraph").select(
        *section_key, "paragraph"
    )


def _find_unmatched_nodes(nodes: DataFrame, order_col: str) -> DataFrame:
    """Match nodes one-to-one by digest across a document's two versions and return the rest."""
    digest_window = Window.partitionBy("doc_id", "digest")
    version_window = Window.partitionBy("doc_id", "digest", "change")
    other_version_count = F.count("*").over(digest_window) - F.count("*").over(
        version_window
    )
    is_unmatched = (
        F.row_number().over(version_window.orderBy(order_col)) > other_version_count
    )
    return (
        nodes.withColumn("left_over", is_unmatched)
        .filter("left_over")
        .drop("left_over")
    )


def _digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256).alias("digest")


def _build_paragraph_node(text: Column) -> Column:
    leaves = F.transform(
        F.split(text, _SENTENCE_BOUNDARY), lambda sentence: F.sha2(sentence, 256)
    )
    return let(
        leaves,
        lambda sentences: F.struct(_digest(sentences), sentences.alias("sentences")),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, index: Column) -> Column:
        digest = paragraph["digest"]
        is_boundary = (
            (digest < "4")
            | (digest == _BLANK_PARAGRAPH_DIGEST)
            | (index + 1 == F.size(paragraphs))
        )
        return F.when(is_boundary, index + 1)

    def split_sections(section_ends: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            first = F.coalesce(F.get(section_ends, index - 1), F.lit(0))
            return let(
                F.slice(paragraphs, first + 1, end - first),
                lambda children: F.struct(
                    _digest(children["digest"]),
                    first.alias("first"),
                    children.alias("paragraphs"),
                ),
            )

        return F.transform(section_ends, build_section)

    return let(
        F.array_compact(F.transform(paragraphs, get_section_end)), split_sections
    )


def _leaves(tree: Column) -> Column:
    return F.array_distinct(
        F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
    )


def _first_difference(left_nodes: Column, right_nodes: Column) -> Column:
    matches = F.zip_with(
        left_nodes["digest"], right_nodes["digest"], lambda a, b: a.eqNullSafe(b)
    )
    return (F.array_position(matches, False) - 1).cast("int")
