"""Read feed documents from a folder of XML files that keep their upstream file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_GLOB = "xbrlrss-[0-9][0-9][0-9][0-9]-[0-9][0-9].xml"
_YEAR_AND_MONTH = r"(\d{4})-(\d\d)\.xml\z"

_PATH_HASH_BITS = 30


def read_feed_files(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Recursively read the ``xbrlrss-YYYY-MM.xml`` files under ``folder`` as a ``feeds`` table.

    Keep successive snapshots of a month in separate subfolders. ``feed_id`` combines the file's
    modification time with a hash of its path, so newer files sort after older ones.
    """
    reader = spark.readStream if stream else spark.read
    files = reader.load(
        folder,
        "binaryFile",
        _FILE_SCHEMA,
        pathGlobFilter=_FILE_GLOB,
        recursiveFileLookup=True,
    )
    mtime_bits = F.shiftleft(F.unix_seconds("modificationTime"), _PATH_HASH_BITS)
    return files.select(
        (
            mtime_bits + F.shiftrightunsigned(F.xxhash64("path"), 64 - _PATH_HASH_BITS)
        ).alias("feed_id"),
        F.col("path").alias("url"),
        F.regexp_extract("path", _YEAR_AND_MONTH, 1).cast("int").alias("feed_year"),
        F.regexp_extract("path", _YEAR_AND_MONTH, 2).cast("int").alias("feed_month"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("content").alias("payload"),
    )
