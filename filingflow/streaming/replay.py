"""Replay historical data through a streaming job to backfill its tables or test a change."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingflow.operators.slices import compute_slice_number
from filingflow.session import configured
from filingflow.sources.tables import read_table, table_path
from filingflow.storage.paths import SharedPath
from filingflow.storage.scratch import create_work_folder
from filingflow.streaming.running import read_stream

# SQL expressions that give each table's original arrival order.
ARRIVAL_ORDER = {
    "feeds": "feed_id",
    "archives": "unix_micros(fetched_at)",
    "listings": "unix_micros(received_at)",
    "filing_docs": "unix_micros(fetched_at)",
    "request_log": "unix_micros(requested_at)",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STORED_BYTES_PER_PARTITION = 8 << 20
_MIN_PARTITIONS = 4


def replay(
    spark: SparkSession,
    input_dir: str,
    table_names: Sequence[str],
    job: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Split the named tables into batches by arrival order and run ``job`` as each batch lands.

    ``job`` receives one stream per table and a ``checkpoint``. It stops after each batch and is
    restarted from that checkpoint for the next one.
    """
    shuffle_conf = {
        _SHUFFLE_PARTITIONS_KEY: str(
            _estimate_state_partitions(spark, input_dir, table_names)
        )
    }
    with create_work_folder(spark, "replay") as work_dir, configured(
        spark, shuffle_conf
    ):
        for name in table_names:
            df = read_table(spark, input_dir, name)
            sliced_df = df.withColumn(
                "slice",
                compute_slice_number(df, F.expr(ARRIVAL_ORDER[name]), num_batches),
            )
            sliced_df.write.partitionBy("slice").parquet(f"{work_dir}/waiting/{name}")
            (work_dir / f"landing/{name}").make_folder()
        streams = [
            read_stream(spark, f"{work_dir}/landing/{name}", name)
            for name in table_names
        ]
        for batch_index in range(num_batches):
            for name in table_names:
                staging_path = work_dir / f"waiting/{name}/slice={batch_index}"
                if staging_path.exists():
                    staging_path.move_to(work_dir / f"landing/{name}/{batch_index}")
            job(*streams, checkpoint=f"{work_dir}/checkpoint").awaitTermination()


def _estimate_state_partitions(
    spark: SparkSession, input_dir: str, table_names: Sequence[str]
) -> int:
    """Size the state partition count to the input, as every micro-batch commits each partition."""
    total_bytes = sum(
        SharedPath(spark, table_path(input_dir, name)).size() for name in table_names
    )
    num_partitions = max(_MIN_PARTITIONS, total_bytes // _STORED_BYTES_PER_PARTITION)
    return min(num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
