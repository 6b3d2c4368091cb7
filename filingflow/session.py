"""SparkSession setup and the default configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A row can hold a whole archive or document; the default of 4096 rows would exceed task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streams that never drop late rows keep more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with ``SETTINGS`` as defaults.

    Both ``settings`` and any configuration passed to ``spark-submit`` override these defaults.
    """
    builder = SparkSession.builder.appName("filingflow")
    if master:
        builder = builder.master(master)
    return apply_default_settings(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply ``SETTINGS`` to an existing session without overriding explicitly set values."""
    for key, value in get_missing_settings(spark).items():
        spark.conf.set(key, value)
    return spark


def get_missing_settings(spark: SparkSession) -> dict[str, str]:
    """Return the entries of ``SETTINGS`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in SETTINGS.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
