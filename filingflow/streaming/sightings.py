"""Stateful stream deduplication with no state expiry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Emit each key once, in the first micro-batch containing it, with its lowest ``order_by`` tuple.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task and keep an arbitrary row.
    Aggregating instead combines duplicates before the shuffle. The state tracks each key's first
    and last micro-batch timestamps, which match only in its first batch. Use ``update`` output mode.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    first_row_aggs = [F.min(F.struct(*order_by)).alias("_first")] if order_by else []
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key)
        .agg(is_new, *first_row_aggs)
        .filter("_is_new")
        .select(*key, *(f"_first.{name}" for name in order_by))
    )
