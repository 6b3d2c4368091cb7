"""Graph algorithms implemented as iterative joins over ``source`` and ``target`` edges.

Each runs until convergence, in a number of iterations logarithmic in the longest path length.
Every iteration is materialized to scratch storage, so losing an executor costs at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingflow.operators.keyed import attach
from filingflow.storage.scratch import materialize, materialize_and_check_any


def resolve_pointer_chains(edges: DataFrame) -> DataFrame:
    """Return each source's final ``target`` and distance in ``hops``, given one edge per source.

    Both are null if the chain enters a cycle. Pointer jumping doubles the distance covered in each
    iteration. An unresolved acyclic chain always has a suffix that resolves in the current
    iteration, so once an iteration resolves nothing, only cycles remain.
    """
    is_resolved = F.col("ended")
    unresolved = materialize(
        edges.select(
            "source",
            "target",
            F.lit(1).cast("long").alias("hops"),
            F.lit(False).alias("ended"),
        )
    )
    resolved = unresolved.limit(0)
    made_progress = True
    while made_progress:
        next_edges = unresolved.union(resolved).toDF(
            "target", "next_target", "next_hops", "next_ended"
        )
        updated = unresolved.join(next_edges, "target", "left").select(
            "source",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        updated, made_progress = materialize_and_check_any(updated, is_resolved)
        resolved = resolved.union(updated.filter(is_resolved))
        unresolved = updated.filter(~is_resolved)
    cyclic_sources = unresolved.select("source")
    return resolved.drop("ended").unionByName(cyclic_sources, allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, which itself gets no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neighbourhoods are reduced to their minimum, never collected, and
    the number of edges never grows.
    """
    node = F.col("node")
    neighbour = F.col("lower")
    min_neighbour = F.col("least")
    current_edges = materialize(
        edges.select(
            F.greatest("source", "target").alias("node"),
            F.least("source", "target").alias("lower"),
        ).filter(node != neighbour)
    )
    has_changes = True
    while has_changes:
        parents = (
            current_edges.groupBy("node").agg(F.min("lower")).toDF("lower", "least")
        )
        large_star = attach(current_edges, parents, ["lower"], "left").select(
            node,
            F.coalesce(min_neighbour, neighbour).alias("lower"),
            min_neighbour.isNotNull().alias("changed"),
        )
        min_by_node = large_star.groupBy("node").agg(F.min("lower").alias("least"))
        small_star = (
            attach(large_star, min_by_node, ["node"])
            .groupBy(
                F.when(neighbour == min_neighbour, node)
                .otherwise(neighbour)
                .alias("node"),
                min_neighbour,
            )
            .agg(
                F.bool_or(F.col("changed") | (neighbour != min_neighbour)).alias(
                    "changed"
                )
            )
        )
        current_edges, has_changes = materialize_and_check_any(
            small_star, F.col("changed")
        )
        current_edges = current_edges.select(node, min_neighbour.alias("lower"))
    return current_edges.toDF("node", "component")
