"""Bitmap-based distinct counts of a filing's elements, unaffected by duplicate loads.

A ``distinct`` would shuffle every element. Grouping by ``position_block`` instead packs 64
positions into one bitmap, so partial aggregation combines most rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def position_block() -> Column:
    """Return the grouping key that ``count_positions`` requires in addition to ``filing_id``."""
    return F.shiftright("pos", 6).alias("position_block")


def count_positions(condition: Column | None = None) -> Column:
    """Return an aggregate counting distinct ``pos`` per block over rows matching ``condition``."""
    bitmask = F.expr("shiftleft(1L, pos & 63)")
    if condition is not None:
        bitmask = F.when(condition, bitmask).otherwise(0)
    return F.bit_count(F.bit_or(bitmask))
