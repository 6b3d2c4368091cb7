"""Window functions for skewed keys whose rows are too many for one task.

A plain window sorts all rows of a key in one task, and a single trust can account for a third of
all filings. These functions first range-partition the rows by key and sort order into blocks, one
per partition. Windows run within each block, and only the boundary rows of each block go through a
window over the whole key.

``order_by`` must uniquely order the rows of a key. Groups whose size is bounded by the calendar,
such as a company's distinct dates, don't need this and use plain windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filingflow.storage.scratch import materialize


def with_lag_and_lead(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``lag`` and ``lead`` of the given columns, as the structs ``previous`` and ``following``.

    A struct is added only if columns are given for it, and is null where the key has no such row.
    """
    shift_exprs = {
        name: shift_fn(F.struct(*columns))
        for name, shift_fn, columns in (
            ("previous", F.lag, previous),
            ("following", F.lead, following),
        )
        if columns
    }
    block_window = _within_block_window(key, order_by)
    is_boundary = (
        F.lag("_block").over(block_window).isNull()
        | F.lead("_block").over(block_window).isNull()
    )
    boundary_window = _cross_block_window(key, order_by, F.col("_at_edge"))
    return (
        _assign_range_blocks(df, key, order_by)
        .withColumns(
            {"_at_edge": is_boundary}
            | {name: expr.over(block_window) for name, expr in shift_exprs.items()}
        )
        .withColumns(
            {
                name: F.coalesce(name, expr.over(boundary_window))
                for name, expr in shift_exprs.items()
            }
        )
        .drop("_block", "_at_edge")
    )


def with_running_total(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight``, and ``total``, its sum over the key.

    With a weight of one, these are the row number and the group size. Only the first and last key
    of a block can span other blocks, so at most two rows per block are broadcast.
    """
    blocks = materialize(_assign_range_blocks(df, key, order_by))
    offsets = F.broadcast(_compute_block_offsets(blocks, key, weight))
    join_condition = [
        F.col(name).eqNullSafe(F.col("_part")[name]) for name in (*key, "_block")
    ]
    block_window = _within_block_window(key, order_by)
    frame_start = Window.unboundedPreceding
    running_sum = F.sum(weight).over(
        block_window.rowsBetween(frame_start, Window.currentRow)
    )
    block_total = F.sum(weight).over(
        block_window.rowsBetween(frame_start, Window.unboundedFollowing)
    )
    return (
        blocks.withColumns({"running": running_sum, "total": block_total})
        .join(offsets, join_condition, "left")
        .withColumns(
            {
                "running": F.col("running") + F.coalesce("_before", F.lit(0)),
                "total": F.coalesce("_overall", "total"),
            }
        )
        .drop("_block", *offsets.columns)
    )


def compute_value_ranks(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows ``below``, ``equal`` and in ``total`` per key and distinct non-null value."""
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*key, value_col)
        .agg(F.count("*").alias("equal"))
    )
    ranked = with_running_total(counts, key, [value_col], F.col("equal"))
    below = F.col("running") - F.col("equal")
    return ranked.select(*key, value_col, below.alias("below"), "equal", "total")


def contains_rank(rank: Column) -> Column:
    """Return whether a ``compute_value_ranks`` row covers the given 1-based ascending rank."""
    return (F.col("below") < rank) & (rank <= F.col("below") + F.col("equal"))


def _assign_range_blocks(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign block IDs. Spark computes range bounds once, so a retried task gets the same rows."""
    return df.repartitionByRange(*key, *order_by).withColumn(
        "_block", F.spark_partition_id()
    )


def _compute_block_offsets(
    blocks: DataFrame, key: Sequence[str], weight: Column
) -> DataFrame:
    """Compute the offset (``_before``) and total (``_overall``) per block of a multi-block key."""
    key_window = Window.partitionBy(*key)
    preceding_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocks.groupBy(*key, "_block")
        .agg(F.sum(weight).alias("_sum"))
        .select(
            F.struct(*key, "_block").alias("_part"),
            F.sum("_sum").over(preceding_window).alias("_before"),
            F.sum("_sum").over(key_window).alias("_overall"),
            F.count("*").over(key_window).alias("_parts"),
        )
        .filter(F.col("_parts") > 1)
    )


def _within_block_window(key: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key, "_block").orderBy(*order_by)


def _cross_block_window(
    key: Sequence[str], order_by: Sequence[str], is_boundary: Column
) -> WindowSpec:
    """Return a window that groups a key's boundary rows and partitions its other rows by block."""
    return Window.partitionBy(*key, F.when(~is_boundary, F.col("_block"))).orderBy(
        *order_by
    )
