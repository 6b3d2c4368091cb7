"""Run Python on executors where Spark has no built-in support: ZIP, schemaless XML and I/O."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingflow.storage.paths import SharedPath

# Target size of Arrow batches to and from Python workers, regardless of how much rows expand.
_BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_RECORD = 200

# Maximum expected size of a Parquet row group, which is read by a single task.
_ROW_GROUP_BYTES = 128 << 20

# Minimum on-disk size of documents that justifies a separate parsing task.
_PARSED_BYTES_PER_TASK = 128 << 10


def expand_rows(
    df: DataFrame,
    input_columns: Sequence[str],
    expand_fn: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map ``expand_fn`` over each row's ``input_columns``, replacing them with its output.

    The other columns are repeated for each output record and stay in Arrow format. Spark cannot
    push filters or projections through this step, so apply them first.

    A row may hold a whole archive, and a worker retains the memory used by its largest batches, so
    this sets an Arrow batch size limit if the session has none. The setting is not restored,
    because Spark only reads it when the result is computed.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    passthrough_columns = [field.name for field in passthrough_fields]
    record_schema = StructType.fromDDL(schema)
    record_type = pa.struct(to_arrow_schema(record_schema))
    output_columns = passthrough_columns + record_schema.names

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        indices = pa.array(row_indices, pa.int32())
        passthrough_arrays = [
            batch.column(name).take(indices) for name in passthrough_columns
        ]
        return pa.record_batch(
            passthrough_arrays + pa.array(records, record_type).flatten(),
            names=output_columns,
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records, buffered_bytes = [], [], 0
            for row_index, values in enumerate(zip(*map(batch.column, input_columns))):
                for record in expand_fn(*(value.as_py() for value in values)):
                    row_indices.append(row_index)
                    records.append(record)
                    buffered_bytes += _estimate_size(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_batch(batch, row_indices, records)
                        row_indices, records, buffered_bytes = [], [], 0
            if records:
                yield build_batch(batch, row_indices, records)

    return df.mapInArrow(
        expand_batches, StructType(passthrough_fields + record_schema.fields)
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for small rows that are costly to process, such as URLs or file names.

    By default, Spark sizes partitions by bytes and would put all such rows into a few tasks.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_parsing_task_count(source_df: DataFrame) -> int | None:
    """Return the task count needed to parallelize parsing of a table across the available cores.

    Returns ``None`` if no repartition is needed: the table already has a file or row group per
    core, or is too small to justify a shuffle.
    """
    spark = source_df.sparkSession
    files = source_df.inputFiles()
    core_count = spark.sparkContext.defaultParallelism
    if len(files) >= core_count:
        return None
    total_bytes = sum(SharedPath(spark, unquote(file)).size() for file in files)
    task_count = min(core_count, total_bytes // _PARSED_BYTES_PER_TASK)
    return (
        task_count
        if task_count > len(files) and total_bytes < core_count * _ROW_GROUP_BYTES
        else None
    )


def _estimate_size(record: tuple) -> int:
    size = _BYTES_PER_RECORD
    for value in record:
        if isinstance(value, bytes):
            size += len(value)
        elif isinstance(value, list):
            size += len(value) * _BYTES_PER_RECORD
    return size
