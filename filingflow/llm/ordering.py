"""Ordered ids and running totals over a table or large group, without a single-partition sort."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


def with_ordered_id(df: DataFrame, order_cols: Sequence[str], id_col: str) -> DataFrame:
    """Assign increasing ids in the order of ``order_cols``, which must uniquely identify each row.

    Ids are consecutive within a partition, with gaps between partitions. They are stable for only
    one execution of the plan, including task retries, so materialize the result before reusing it.
    """
    return df.orderBy(*order_cols).withColumn(id_col, F.monotonically_increasing_id())


def previous_ordered_id(df: DataFrame, id_col: str) -> Column:
    """Return the previous row's id, or null for the first row.

    ``df`` must be materialized output of ``with_ordered_id``. Collects one id per partition.
    """
    row_id = F.col(id_col)
    partition_ends = (
        df.groupBy(F.shiftright(row_id, _ROW_BITS))
        .agg(F.max(row_id).alias("last"))
        .collect()
    )
    preceding_ends = F.filter(
        long_array([row.last for row in partition_ends]),
        lambda last_id: last_id < row_id,
    )
    return F.when(row_id % (1 << _ROW_BITS) > 0, row_id - 1).otherwise(
        F.array_max(preceding_ends)
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array that is a single literal in the plan, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def with_running_totals(
    df: DataFrame,
    group_col: str,
    block_col: str,
    order_cols: Sequence[str],
    exprs: Mapping[str, Column],
    agg_func: Callable[[Column], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Add a running aggregate of each expression per group, ordered by block, then ``order_cols``.

    Each window covers either one block or one subtotal per block, never all rows of a group.
    ``combine`` must merge two partial aggregates and have zero as its identity. The group and
    block columns must be non-null.
    """
    start = Window.unboundedPreceding
    preceding_window = (
        Window.partitionBy(group_col).orderBy(block_col).rowsBetween(start, -1)
    )
    running_window = (
        Window.partitionBy(group_col, block_col)
        .orderBy(*order_cols)
        .rowsBetween(start, Window.currentRow)
    )
    block_totals = df.groupBy(group_col, block_col).agg(
        *(agg_func(expr).alias(name) for name, expr in exprs.items())
    )
    offset_exprs = [
        F.coalesce(agg_func(F.col(name)).over(preceding_window), F.lit(0)).alias(name)
        for name in exprs
    ]
    block_offsets = block_totals.select(
        group_col, block_col, F.struct(*offset_exprs).alias("_before")
    )
    running_totals = {
        name: combine(F.col("_before")[name], agg_func(expr).over(running_window))
        for name, expr in exprs.items()
    }
    return (
        df.join(block_offsets, [group_col, block_col])
        .withColumns(running_totals)
        .drop("_before")
    )
