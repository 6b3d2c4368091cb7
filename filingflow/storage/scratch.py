"""Materialize intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from filingflow.session import configured
from filingflow.storage.paths import ManagedFolder

# Let each task write several partitions concurrently instead of buffering and sorting all its rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may lack one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filingflow-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create an empty folder in shared scratch space, deleted when its ``with`` block exits."""
    return ManagedFolder(spark, get_scratch_root(spark), prefix)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared scratch space, deleted on application exit."""
    return str(create_work_folder(spark, prefix))


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table at ``path`` or in scratch space, and read it back.

    This truncates the lineage and lets Spark plan later joins using the table's actual size.
    """
    path = path or f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitioned(
    rows: DataFrame, partition_columns: Sequence[str], path: str | None = None
) -> DataFrame:
    """Materialize ``rows`` partitioned by ``partition_columns`` to enable partition pruning."""
    path = path or f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    with configured(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        rows.write.partitionBy(*partition_columns).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def materialize_and_check_any(
    rows: DataFrame, condition: Column
) -> tuple[DataFrame, bool]:
    """Materialize ``rows`` and return the result and whether any row matches ``condition``."""
    materialized_df = materialize(rows)
    return materialized_df, not materialized_df.filter(condition).isEmpty()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse by the writes in a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
