"""Exact Jaccard self-join on word shingles, using prefix filters under multiple global orderings.

A pair is a candidate only if its prefixes share a shingle under each ordering (Rong et al.,
"Efficient and Scalable Processing of String Similarity Join", 2013) and it passes the length and
positional filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
The first ordering supplies the join key; the others filter candidates before the full sets are
compared. Documents with identical shingle sets are collapsed into a single node.

Null texts and texts without words have no shingles and never match. Duplicate rows count as one
document. Texts are not truncated, and the number of candidates or matches is not capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.llm.documents import annotate, deduplicate_documents
from filingflow.llm.shingle_sets import JaccardRule, rank_shingle_sets
from filingflow.llm.steps import Store, stored_steps
from filingflow.operators.graphs import connected_components
from filingflow.operators.keyed import attach
from filingflow.storage.scratch import materialize

# Approximate number of nodes on each side of a tile in a posting list's self-join.
_TILE = 512

# A component with at least 1 / _SIDES of a shingle's postings gets its own ``side`` label. All
# smaller components share the _MIXED label.
_SIDES, _MIXED = 64, -1


def assign_near_duplicate_components(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size``.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``. An
    unmatched document forms its own component. Existing columns are preserved unless an added
    column has the same name.
    """
    return annotate(
        docs,
        _find_components(docs, rule),
        lambda assignment: {
            "n_shingles": assignment["n_shingles"],
            "component_id": assignment["first"]["doc_id"],
            "component_size": assignment["size"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep one row per component, choosing the smallest ``doc_id`` (nulls last)."""
    return deduplicate_documents(
        docs, _find_components(docs, rule).filter("key != first")
    )


def find_similar_pairs(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between document classes, and the members of each class.

    A class groups documents with identical shingle sets. Edges have ``class_id``,
    ``other_class_id`` and ``similarity``. Members have ``doc_id`` and ``class_id``, the smallest id
    in the class. A group of n near-duplicates can have O(n^2) edges;
    ``assign_near_duplicate_components`` finds the groups without enumerating them.
    """
    with stored_steps(docs.sparkSession, "jaccard") as store:
        index = _PrefixIndex(docs, rule, store)
        class_ids = store(
            index.members.groupBy("node").agg(F.min("key.doc_id").alias("class_id"))
        )
        singleton_postings = index.postings.withColumn("component", F.col("node"))
        edges = (
            index.verified(index.pairs_across(singleton_postings))
            .join(class_ids.toDF("source", "one"), "source")
            .join(class_ids.toDF("target", "other"), "target")
            .select(
                F.least("one", "other").alias("class_id"),
                F.greatest("one", "other").alias("other_class_id"),
                "similarity",
            )
        )
        members = index.members.join(class_ids, "node").select("key.doc_id", "class_id")
        return materialize(edges), materialize(members)


def _find_components(docs: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return each ``key`` with its ``n_shingles`` and its component's ``first`` key and ``size``.

    The first pass compares the nodes in each posting list with a single pivot, which connects a
    group of near-duplicates in linear work. The second pass only needs to compare candidates in
    different components, and does so exhaustively.
    """
    with stored_steps(docs.sparkSession, "jaccard") as store:
        index = _PrefixIndex(docs, rule, store)
        pivot_components = connected_components(
            index.verified(index.pairs_with_pivots())
        )
        cross_edges = store(
            index.verified(
                index.pairs_across(
                    store(_with_component_labels(index.postings, pivot_components))
                )
            )
        )
        edges = cross_edges.select("source", "target").union(pivot_components)
        components = (
            pivot_components if cross_edges.isEmpty() else connected_components(edges)
        )
        members = store(_with_component_labels(index.members, components))
        first_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
        component_stats = members.groupBy("component").agg(
            first_key.alias("first"), F.count("*").alias("size")
        )
        assignments = attach(members, component_stats, ["component"])
        return materialize(assignments.select("key", "n_shingles", "first", "size"))


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


class _PrefixIndex:
    """Inverted index over the first prefix of each distinct shingle set that may have a match.

    ``members`` holds each document's ``key``, ``n_shingles`` and ``node``. ``postings`` holds each
    node's ``size``, a ``shingle`` and ``room``, the number of shingles at or after that position.
    """

    def __init__(self, docs: DataFrame, rule: JaccardRule, store: Store) -> None:
        self._ratio, self._store = rule.ratio, store
        with stored_steps(docs.sparkSession, "shingles") as store_temp:
            shingle_sets = store_temp(rank_shingle_sets(docs, rule))
            candidate_sets = shingle_sets.dropna(subset=["digest"])
            canonical_nodes = store_temp(
                candidate_sets.groupBy("digest").agg(F.min("node").alias("node"))
            )
            merged = candidate_sets.drop("node").join(canonical_nodes, "digest")
            members = merged.unionByName(shingle_sets.filter(F.isnull("digest")))
            self.members = store(members.select("key", "n_shingles", "node"))
            self._sets = store(
                candidate_sets.drop("key", "digest").join(
                    canonical_nodes, "node", "left_semi"
                )
            )
        size = F.col("n_shingles")
        self.postings = self._sets.select(
            "*", F.posexplode(F.col("prefixes")[0]).alias("place", "shingle")
        ).select(
            "shingle",
            "node",
            size.alias("size"),
            (size - F.col("skipped") - F.col("place")).alias("room"),
        )

    def pairs_with_pivots(self) -> DataFrame:
        """Pair each posting with its shingle's pivot, the node with the fewest rarer shingles."""
        postings = self.postings.select(
            "shingle", F.struct("node", "size", "room").alias("one")
        )
        pivot = F.min(F.struct(F.col("one.size") - F.col("one.room"), "one"))["one"]
        pivots = postings.groupBy("shingle").agg(pivot.alias("other"))
        return (
            attach(postings, pivots, ["shingle"])
            .filter(self._could_link() & (F.col("one.node") != F.col("other.node")))
            .select(
                F.col("one.node").alias("source"), F.col("other.node").alias("target")
            )
        )

    def pairs_across(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs of nodes that share a shingle but differ in ``component``.

        Postings are grouped by ``kind`` (shingle, size, room and side), and the filters run on
        pairs of groups. This avoids self-joining a large component and prunes large groups of
        insufficiently similar texts at once. The remaining groups are joined in a grid of tiles.
        """
        cross_postings = self._store(_cross_component_postings(postings))
        groups = cross_postings.groupBy("kind").agg(
            F.ceil(F.count("*") / _TILE).alias("lanes")
        )
        buckets = (
            attach(cross_postings, groups, ["kind"])
            .groupBy("kind", F.pmod(F.xxhash64("node"), F.col("lanes")))
            .agg(F.collect_list(F.struct("node", "component")))
        )
        left, right = F.col("one"), F.col("other")
        may_span_components = (left["side"] != right["side"]) | (left["side"] == _MIXED)
        join_condition = (
            (left["shingle"] == right["shingle"])
            & (left <= right)
            & may_span_components
            & self._could_link()
        )
        node_cols = "mine.node", "theirs.node"
        return (
            groups.toDF("one", "rows")
            .join(groups.toDF("other", "columns"), join_condition)
            .withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
            .withColumn("column", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
            .join(buckets.toDF("one", "row", "mine"), ["one", "row"])
            .join(buckets.toDF("other", "column", "theirs"), ["other", "column"])
            .withColumn("mine", F.explode("mine"))
            .withColumn("theirs", F.explode("theirs"))
            .filter(F.col("mine.component") != F.col("theirs.component"))
            .select(
                F.greatest(*node_cols).alias("source"),
                F.least(*node_cols).alias("target"),
            )
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that meet the Jaccard threshold, with their ``similarity``.

        Full shingle sets are joined only for pairs whose prefixes overlap under every ordering.
        """
        prefix_overlaps = F.zip_with(
            "one", "other", lambda left, right: F.arrays_overlap(left, right)
        )
        candidates = self._with_values(pairs.distinct(), "prefixes").filter(
            F.array_min(prefix_overlaps)
        )
        intersection_size = F.col("common")
        union_size = F.size("one") + F.size("other") - intersection_size
        return (
            self._with_values(
                self._store(candidates.select("source", "target")), "shingles"
            )
            .withColumn(
                "common", F.size(F.array_intersect("one", "other")).cast("long")
            )
            .filter(
                intersection_size * self._ratio.denominator
                >= union_size * self._ratio.numerator
            )
            .select(
                "source", "target", (intersection_size / union_size).alias("similarity")
            )
        )

    def _with_values(self, pairs: DataFrame, column: str) -> DataFrame:
        """Look up ``column`` for both nodes of each pair.

        A pivot is the ``target`` of many pairs, so its value is joined last to avoid shuffling it.
        """
        values = self._sets.select("node", column)
        with_source = pairs.join(values.toDF("source", "one"), "source")
        return with_source.join(values.toDF("target", "other"), "target")

    def _could_link(self) -> Column:
        """Check whether ``one`` and ``other`` can match if this is their first shared shingle."""
        max_overlap = F.least("one.room", "other.room")
        min_union_size = F.col("one.size") + F.col("other.size") - max_overlap
        return (
            max_overlap * self._ratio.denominator
            >= min_union_size * self._ratio.numerator
        )


def _cross_component_postings(postings: DataFrame) -> DataFrame:
    """Return postings for shingles found in multiple components, with a ``kind`` grouping key."""
    component_counts = postings.groupBy("shingle", "component").count()
    totals = component_counts.groupBy("shingle").agg(F.sum("count").alias("total"))
    count, total = F.col("count"), F.col("total")
    side = F.when(count * _SIDES >= total, F.col("component")).otherwise(_MIXED)
    sides = (
        attach(component_counts, totals, ["shingle"])
        .filter(count < total)
        .withColumn("side", side)
    )
    group_key = F.struct("shingle", "size", "room", "side").alias("kind")
    return attach(postings, sides, ["shingle", "component"]).select(
        group_key, "node", "component"
    )
