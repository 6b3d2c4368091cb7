"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter condition that references
    it, which can repeat expensive parsing. Spark cannot push these filters below a generator, so
    the columns are emitted by a single-row generator that acts as an optimization barrier.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
