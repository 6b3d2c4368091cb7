"""Helpers for reading landing directories and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filingflow.session import configured, get_missing_settings
from filingflow.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession,
    landing_path: str,
    name: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``landing_path`` using the named table's schema.

    Each file is read only once, so give every new snapshot of a feed a new file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(landing_path)


def read_landed(spark: SparkSession, landing_path: str, name: str) -> DataFrame:
    """Read all files currently under ``landing_path``; the batch equivalent of ``read_stream``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        landing_path, recursiveFileLookup=True
    )


def start(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and an idempotency token.

    A replayed batch gets the same token. The query processes the available data and stops, unless
    ``every`` sets a trigger interval such as ``"1 minute"``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, f"{checkpoint}#{batch_id}")

    writer = (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    # A query captures its config at startup, so the caller's session can be restored afterwards.
    with configured(df.sparkSession, get_missing_settings(df.sparkSession)):
        return writer.start()
