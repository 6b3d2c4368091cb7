"""Skew-resistant deduplication, joins and filtering by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.storage.scratch import materialize


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(rows, key, order_by, F.max_by)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _deduplicate_by_key(rows, key, order_by, F.min_by)


def attach(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, allowing skew join optimization.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A lookup that was just aggregated by the join key does not, so a hot key would
    end up in one task. Wrapping the join key in a struct forces a separate shuffle of the lookup.
    Spark still broadcasts a lookup that is small at runtime. Null keys never match.
    """
    join_key = F.struct(*on)
    value_cols = [name for name in lookup.columns if name not in on]
    keyed_lookup = lookup.dropna(subset=list(on)).select(
        join_key.alias("_lookup_key"), *value_cols
    )
    return rows.join(keyed_lookup, join_key == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def prefilter_groups(rows: DataFrame, key: Sequence[str], having: Column) -> DataFrame:
    """Filter to a superset of the groups that satisfy ``having``, before more expensive work.

    Only a hash of each key is shuffled. Hashes can collide, so ``having`` must be a monotonic
    aggregate predicate: adding rows must never make it false. The input is scanned twice.
    """
    key_hash = F.xxhash64(*key)
    groups = (
        rows.groupBy(key_hash.alias("_digest"))
        .agg(having.alias("_wanted"))
        .filter("_wanted")
    )
    return rows.join(materialize(groups), key_hash == F.col("_digest"), "left_semi")


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in key))
    deduplicated = rows.groupBy(*key).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        [name if name in key else f"_row.{name}" for name in rows.columns]
    )
