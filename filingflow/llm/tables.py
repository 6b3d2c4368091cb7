"""Corpus tables, each stored at ``<folder>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` (1 is good, 0 is bad)
- ``benchmark``: ``item_id``, ``text``
- ``pages``: ``page_id``, ``url``, ``html``
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingflow.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, name))
