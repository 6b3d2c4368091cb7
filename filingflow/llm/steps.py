"""Materialize an operator's intermediate steps, keeping disk usage near that of its largest one."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from filingflow.session import configured
from filingflow.storage.scratch import materialize, create_work_folder

Store = Callable[[DataFrame], DataFrame]

_SETTINGS = {
    # Shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def stored_steps(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared scratch space and returns a scan of it.

    The tables survive executor loss and are deleted when the ``with`` block exits. An operator's
    final result must outlive the block, so pass it to ``materialize`` instead.
    """
    step_ids = itertools.count()
    with create_work_folder(spark, label) as folder, configured(spark, _SETTINGS):
        yield lambda df: materialize(df, f"{folder}/{next(step_ids)}")
