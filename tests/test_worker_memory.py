"""Test that Python worker memory usage is bounded regardless of partition size."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingflow.sources.rowwise import expand_rows

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_expand_rows_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    payload_col = F.repeat(F.lit("x"), 100_000).cast("binary").alias("payload")
    payloads_df = (
        spark.newSession().range(300, numPartitions=1).select("id", payload_col)
    )
    original_map_in_arrow = payloads_df.mapInArrow
    log_path = tmp_path / "batch sizes"

    def log_batch_sizes(batches):
        for batch in batches:
            with log_path.open("a") as log_file:
                print(batch.nbytes, file=log_file)
            yield batch

    def map_in_arrow_spy(func, schema):
        return original_map_in_arrow(
            lambda batches: log_batch_sizes(func(log_batch_sizes(batches))), schema
        )

    monkeypatch.setattr(payloads_df, "mapInArrow", map_in_arrow_spy)
    copies_df = expand_rows(
        payloads_df, ["payload"], lambda payload: [(payload,)], "copy binary"
    )

    assert copies_df.agg(F.count_distinct("id"), F.sum(F.length("copy"))).first() == (
        300,
        30_000_000,
    )
    assert max(map(int, log_path.read_text().split())) < 4 << 20


def test_expand_rows_preserves_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1000")
    expand_rows(session.range(1), ["id"], lambda row_id: [(row_id,)], "copy bigint")
    assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) == "1000"
