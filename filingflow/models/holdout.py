"""Time-based train/test split shared by all models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CUTOFF = date(2018, 1, 1)


def data_split(date_col: str, cutoff: date) -> Column:
    """Return ``train`` for dates before the cutoff and ``test`` otherwise."""
    return F.when(
        F.col(date_col) < F.lit(cutoff.isoformat()).cast("date"), "train"
    ).otherwise("test")


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("data_split") == "train")


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("data_split") == "test")
