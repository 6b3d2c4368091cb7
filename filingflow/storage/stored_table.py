"""A partitioned Parquet table with atomic commits.

Overwriting Parquet in place loses rows if a job fails midway. Instead, each write goes to a new
directory, ``data/load=<id>``, and becomes visible only once a manifest under ``commits`` lists it.
A DataFrame reads a snapshot that stays valid until ``expire`` is called. Concurrent writers are
not supported.
"""

from __future__ import annotations

import bisect
import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingflow.session import configured
from filingflow.sources.rowwise import get_task_count
from filingflow.storage.paths import ManagedFolder, SharedPath
from filingflow.storage.scratch import cached

Partition = tuple[int | str, ...]

# Holds each row's range ID when ``merge`` is called with ``in_ranges``.
RANGE_COLUMN = "_range"

# Once every core has a range, smaller ranges than this don't justify an extra task and file.
_MIN_ROWS_PER_RANGE = 100_000

# File creation has a roughly fixed cost, so spread even small partitions across all cores.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}

# For up to a few hundred directories, listing on the driver is faster than running a Spark job.
_FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256"
}


@dataclass(frozen=True)
class _Commit:
    """Load IDs and source fingerprints per partition, plus the latest idempotency token."""

    number: int = 0
    loads: dict[str, list[str]] = field(default_factory=dict)
    token: str | None = None
    origins: dict[str, str] = field(default_factory=dict)

    def repeats(self, token: str | None) -> bool:
        return token is not None and token == self.token


class StoredTable:
    """A versioned table at ``path`` that reads as empty until the first write.

    Partition columns must be low-cardinality and non-null, such as years, months or stage names.
    Files are sorted by ``sort_by`` so that filters on those columns can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._data = SharedPath(spark, f"{path}/data")
        self._commits = SharedPath(spark, f"{path}/commits")
        self._seen = _Commit()
        self._written: dict[ManagedFolder, set[str]] = {}

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._scan(self._current().loads)

    def missing(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Return the given partitions that were never written. Empty ones count as written."""
        loads = self._current().loads
        return [
            partition
            for partition in partitions
            if self._folder(partition) not in loads
        ]

    def outdated(self, origins: Mapping[Partition, str]) -> list[Partition]:
        """Return the existing partitions whose source fingerprint differs from ``origins``."""
        current = self._current()
        return sorted(
            partition
            for partition, origin in origins.items()
            if self._folder(partition) in current.loads
            and current.origins.get(self._folder(partition)) != origin
        )

    def checksums(
        self, df: DataFrame, expected_partitions: Iterable[Partition] = ()
    ) -> dict[Partition, str]:
        """Return a checksum per partition of ``df``, or "" for expected partitions with no rows."""
        checksum = F.sum(_row_hash(df.columns)).cast("string")
        checksum_rows = df.groupBy(*self._partition_by).agg(checksum).collect()
        return dict.fromkeys(expected_partitions, "") | {
            tuple(row[:-1]): row[-1] for row in checksum_rows
        }

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        current = self._current()
        self._commit(current, self._write(df))

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append ``df`` and return the stored rows. Nothing is committed if ``token`` repeats the last.

        ``df`` is evaluated either way, because a replayed micro-batch must still update its state.
        """
        current = self._current()
        new_loads = self._write(df)
        if not new_loads or current.repeats(token):
            return self._scan({})
        updated_loads = {
            folder: current.loads.get(folder, []) + ids
            for folder, ids in new_loads.items()
        }
        self._commit(current, current.loads | updated_loads, token)
        return self._scan(new_loads)

    def replace(
        self, df: DataFrame, partitions: Iterable[Partition] | Mapping[Partition, str]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged.

        Pass a mapping to also record each partition's source fingerprint for ``outdated`` to check.
        """
        current = self._current()
        partition_origins = (
            partitions
            if isinstance(partitions, Mapping)
            else dict.fromkeys(partitions, "")
        )
        origins = {
            self._folder(partition): origin
            for partition, origin in partition_origins.items()
        }
        loads = current.loads | dict.fromkeys(origins, []) | self._write(df)
        self._commit(current, loads, origins=origins)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        token: str | None = None,
        in_ranges: bool = False,
    ) -> None:
        """Upsert ``df`` by applying ``merge_fn`` to the union of existing and new rows.

        Only partitions present in ``df`` are read, and only changed ones are rewritten. Rows that
        ``merge_fn`` combines must belong to the same partition. The partition columns are scanned
        first, so cache ``df`` if it is expensive to compute. ``token`` works as in ``append``.

        ``in_ranges`` first repartitions the rows into balanced ranges, identified by
        ``RANGE_COLUMN``. Rows with the same partition and sort values share a range. If
        ``merge_fn`` also groups by ``RANGE_COLUMN``, the rows are shuffled only once.
        """
        current = self._current()
        counts_df = df.groupBy(*self._partition_by).agg(F.count("*").alias("_rows"))
        incoming_stats = counts_df.select("*", self._partition_hash()).collect()
        if not incoming_stats or current.repeats(token):
            return
        folders = map(self._folder, incoming_stats)
        existing_loads = {
            folder: current.loads[folder]
            for folder in folders
            if current.loads.get(folder)
        }
        df = df.select(self._columns)
        existing_stats = set()
        if existing_loads:
            existing_df = self._scan(existing_loads)
            df = existing_df.union(df)
            existing_stats = self._summaries(existing_df)
        if in_ranges:
            df = self._in_ranges(df, [*incoming_stats, *existing_stats])
        merged_df = merge_fn(df).select(self._columns)
        if existing_loads:
            new_loads = self._write_changes(existing_stats, merged_df, in_ranges)
        else:
            new_loads = self._write(merged_df, in_ranges)
        if new_loads:
            self._commit(current, current.loads | new_loads, token)

    def compact(self) -> None:
        """Compact the small files left by repeated appends into fewer, larger files."""
        self.overwrite(self.read())

    def expire(self, retained_versions: int = 1) -> None:
        """Delete data written by this instance that the last ``retained_versions`` commits don't use.

        Data written by other runs is never deleted; use ``unused_folders`` to find it.
        """
        latest_version = self._current().number
        commits = map(
            self._read_commit,
            range(max(1, latest_version - retained_versions + 1), latest_version + 1),
        )
        live_paths = {path for commit in commits for path in self._paths(commit.loads)}
        for load_dir, folders in list(self._written.items()):
            load_path = str(load_dir)
            for folder in [
                folder
                for folder in folders
                if f"{load_path}/{folder}" not in live_paths
            ]:
                load_dir.remove(folder)
                folders.remove(folder)
            if not folders:
                load_dir.remove()
                del self._written[load_dir]

    def unused_folders(self) -> list[str]:
        """List data directories the latest commit doesn't reference, for retention cleanup."""
        live_paths = set(self._paths(self._current().loads))
        folders = self._data.glob(f"load=*/{self._any_partition()}")
        return [
            path
            for path in (f"{self._data}/{name}" for name in folders)
            if path not in live_paths
        ]

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self._partition_by, partition)
        )

    def _any_partition(self) -> str:
        return self._folder(("*",) * len(self._partition_by))

    def _paths(self, loads: dict[str, list[str]]) -> list[str]:
        data_path = str(self._data)
        return [
            f"{data_path}/load={load_id}/{folder}"
            for folder, ids in loads.items()
            for load_id in ids
        ]

    def _scan(self, loads: dict[str, list[str]]) -> DataFrame:
        paths = self._paths(loads)
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(f"{self._schema}, load string")
        with configured(self._spark, _FILE_LISTING_SETTINGS):
            return (
                reader.option("basePath", str(self._data))
                .parquet(*paths)
                .select(self._columns)
            )

    def _partition_hash(self) -> Column:
        """Hash the partition columns. A collision only causes partitions to be rewritten together."""
        return F.xxhash64(*self._partition_by).alias("_partition")

    def _summaries(self, df: DataFrame) -> set[Row]:
        """Collect the row count and checksum of each partition."""
        aggregates = F.count("*").alias("_rows"), F.sum(_row_hash(self._columns))
        return set(df.groupBy(self._partition_hash()).agg(*aggregates).collect())

    def _in_ranges(self, df: DataFrame, partition_stats: Iterable[Row]) -> DataFrame:
        """Repartition ``df`` into evenly sized ranges, splitting large partitions across several.

        Boundaries come from the row counts, avoiding the sampling scan of ``repartitionByRange``.
        """
        row_counts = Counter()
        for row in partition_stats:
            row_counts[row["_partition"]] += row["_rows"]
        total_rows = row_counts.total()
        num_cores = self._spark.sparkContext.defaultParallelism
        num_ranges = max(
            num_cores,
            min(get_task_count(self._spark), total_rows // _MIN_ROWS_PER_RANGE),
        )
        widths = {
            partition: count * num_ranges / total_rows
            for partition, count in sorted(row_counts.items())
        }
        starts = dict(zip(widths, accumulate(widths.values(), initial=0.0)))
        start, width = (
            _as_map(mapping)[self._partition_hash()] for mapping in (starts, widths)
        )
        normalized_hash = F.hash(*self._sort_by) / 2**32 + 0.5
        bucketed_df = df.withColumn(
            RANGE_COLUMN, (start + normalized_hash * width).cast("int")
        )
        return bucketed_df.repartitionById(num_ranges, RANGE_COLUMN)

    def _write_changes(
        self, existing_stats: set[Row], merged_df: DataFrame, pre_partitioned: bool
    ) -> dict[str, list[str]]:
        with cached(merged_df):
            changed_hashes = {
                row["_partition"] for row in existing_stats ^ self._summaries(merged_df)
            }
            if not changed_hashes:
                return {}
            return self._write(
                merged_df.filter(self._partition_hash().isin(changed_hashes)),
                pre_partitioned,
            )

    def _write(
        self, df: DataFrame, pre_partitioned: bool = False
    ) -> dict[str, list[str]]:
        """Write ``df`` as sorted, well-sized files, splitting large partitions across tasks.

        Set ``pre_partitioned`` to skip the rebalance if ``df`` is already distributed that way.
        """
        load_dir = ManagedFolder(self._spark, str(self._data), "load=v", lasting=True)
        df = df.select(self._columns)
        if not pre_partitioned:
            df = df.hint("rebalance", *self._partition_by)
        with configured(df.sparkSession, _WRITE_SETTINGS):
            (
                df.sortWithinPartitions(*self._partition_by, *self._sort_by)
                .write.partitionBy(*self._partition_by)
                .parquet(str(load_dir), mode="append")
            )
        folders = load_dir.glob(self._any_partition())
        if folders:
            self._written[load_dir] = set(folders)
        else:
            load_dir.remove()
        return dict.fromkeys(folders, [str(load_dir).rpartition("=")[2]])

    def _commit_file(self, version: int) -> SharedPath:
        return self._commits / f"{version:012d}.json"

    def _read_commit(self, version: int) -> _Commit:
        return _Commit(**json.loads(self._commit_file(version).read_text()))

    def _current(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        cached_version, step = self._seen.number, 1
        while not is_missing(cached_version + step):
            step *= 2
        if offset := bisect.bisect_left(
            range(cached_version + 1, cached_version + step), True, key=is_missing
        ):
            self._seen = self._read_commit(cached_version + offset)
        return self._seen

    def _commit(
        self,
        parent: _Commit,
        loads: dict[str, list[str]],
        token: str | None = None,
        origins: dict[str, str] | None = None,
    ) -> None:
        origins = parent.origins | (origins or {})
        commit = _Commit(parent.number + 1, loads, token or parent.token, origins)
        self._commit_file(commit.number).publish_text(json.dumps(asdict(commit)))
        self._seen = commit


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash each row to a decimal wide enough to sum. Includes null flags, as xxhash64 skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28,0)")


def _as_map(mapping: Mapping[int, float]) -> Column:
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))
