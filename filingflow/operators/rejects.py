"""Reject handling: quarantine invalid records instead of failing the job.

Steps that may encounter bad input add a ``reason`` column, which is null for valid rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_SCHEMA = "stage string, record_key string, reason string"


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows with a null ``reason``, dropping that column."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def get_rejects(
    validated: DataFrame,
    stage: Column | str,
    record_key: Column,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the rows with a ``reason`` as reject records for ``stage``, plus ``extra_cols``."""
    return validated.filter(F.col("reason").isNotNull()).select(
        F.lit(stage).alias("stage"),
        record_key.cast("string").alias("record_key"),
        "reason",
        *extra_cols,
    )


def union_rejects(*stage_rejects: DataFrame) -> DataFrame:
    """Union the rejects of several stages into one DataFrame."""
    return reduce(DataFrame.unionByName, stage_rejects)
