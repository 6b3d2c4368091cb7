"""Split a backlog into ordered slices for incremental loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_slice_number(df: DataFrame, position: Column, num_slices: int) -> Column:
    """Return a 0-based index that assigns each row to one of ``num_slices`` similarly sized slices.

    ``position`` must be numeric and non-null. Slices are ordered by it, and rows with equal
    positions fall in the same slice.
    """
    quantiles = [i / num_slices for i in range(1, num_slices + 1)]
    positions = df.select(position.alias("position"))
    upper_bounds = (
        positions.agg(F.percentile_approx("position", quantiles)).first()[0] or []
    )
    if len(set(upper_bounds)) < len(upper_bounds):
        # A skewed position fills more than one slice and would leave another empty, so deduplicate.
        upper_bounds = (
            positions.distinct()
            .agg(F.percentile_approx("position", quantiles))
            .first()[0]
        )
    return sum(
        ((position > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )


def split_into_slices(
    df: DataFrame, position: Column, num_slices: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_slices`` ordered slices, as assigned by ``compute_slice_number``."""
    slice_number = compute_slice_number(df, position, num_slices)
    return [df.filter(slice_number == i) for i in range(num_slices)]
