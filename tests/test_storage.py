"""Tests for stored tables, scratch space and CSV files."""

from __future__ import annotations

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from filingflow.operators.keyed import latest_per_key
from filingflow.storage.csv_files import FACT_CSV_SCHEMA, read_facts, write_facts
from filingflow.storage.paths import ManagedFolder, SharedPath
from filingflow.storage.scratch import materialize, get_scratch_root
from filingflow.storage.stored_table import StoredTable
from tests.builders import make_df
from tests.comparing import sort_rows, rows

SCHEMA = "name string, version int, year int"


@pytest.fixture
def stored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a table"), SCHEMA, ["year"])
    assert rows(table.read()) == []
    table.append(
        make_df(spark, SCHEMA, [("a", 1, 2018), ("b", 1, 2018), ("c", 1, 2019)])
    )
    return table


def newest(records):
    return latest_per_key(records, ["name"], ["version"])


def test_merge_rewrites_only_affected_partitions(spark, stored):
    before = stored.read()
    stored.merge(make_df(spark, SCHEMA, [("a", 2, 2018), ("d", 1, 2020)]), newest)

    assert rows(stored.read(), "name", "version") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]
    unchanged_files = set(before.inputFiles()) & set(stored.read().inputFiles())
    assert {Path(name).parent.name for name in unchanged_files} == {"year=2019"}
    assert [Path(name).name for name in stored.unused_folders()] == ["year=2018"]
    assert rows(before, "name", "version") == [("a", 1), ("b", 1), ("c", 1)]


def test_expire_removes_only_superseded_data_written_by_same_run(
    spark, stored, tmp_path
):
    later_run = StoredTable(spark, str(tmp_path / "a table"), SCHEMA, ["year"])
    for version in (2, 3, 4):
        later_run.merge(
            make_df(spark, SCHEMA, [("a", version, 2018), ("d", 1, 2020)]), newest
        )
    before = rows(stored.read())
    for retain_count, expected_unused in ((3, 3), (2, 2), (1, 1)):
        later_run.expire(retain_count)
        assert len(stored.unused_folders()) == expected_unused
    stored.expire()
    assert stored.unused_folders() == [] and rows(stored.read()) == before


def test_merge_failure_before_commit_leaves_table_unchanged(spark, stored, monkeypatch):
    before = rows(stored.read())
    batch = make_df(spark, SCHEMA, [("a", 2, 2018)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SharedPath, "move_to", lambda *_: 1 / 0)
        stored.merge(batch, newest)
    assert rows(stored.read()) == before

    stored.merge(batch, newest)
    assert rows(stored.read()) == [("a", 2, 2018), *before[1:]]


def test_concurrent_write_conflict_fails_without_data_loss(spark, stored):
    def deduplicate_with_concurrent_append(records):
        stored.append(make_df(spark, SCHEMA, [("z", 1, 2018)]))
        return newest(records)

    with pytest.raises(FileExistsError):
        stored.merge(
            make_df(spark, SCHEMA, [("a", 2, 2018)]), deduplicate_with_concurrent_append
        )
    assert ("z", 1, 2018) in rows(stored.read())


def test_append_is_idempotent_after_compaction(spark, stored):
    batch = make_df(spark, SCHEMA, [("d", 1, 2019)])
    assert rows(stored.append(batch, "batch 1")) == [("d", 1, 2019)]
    stored.compact()
    assert rows(stored.append(batch, "batch 1")) == []
    assert stored.read().count() == 4
    assert len(stored.read().inputFiles()) == 2


def test_empty_partition_can_be_marked_complete(spark, stored):
    stored.replace(make_df(spark, SCHEMA, []), [(2018,), (2020,)])
    assert rows(stored.read()) == [("c", 1, 2019)]
    assert stored.missing([(2018,), (2019,), (2020,), (2021,)]) == [(2021,)]


def test_partition_column_filter_prunes_partitions(stored, capsys):
    stored.read().filter(F.col("year") == 2019).explain("formatted")
    filters = capsys.readouterr().out.partition("PartitionFilters: ")[2].splitlines()[0]
    assert "= 2019" in filters


def test_materialize_writes_to_shared_scratch_directory(spark):
    root = SharedPath(spark, get_scratch_root(spark)).uri.removeprefix("file:")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(root in name for name in files)


def test_cluster_requires_shared_scratch_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_managed_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "keep").write_text("")
    with ManagedFolder(spark, str(tmp_path), "work") as work_dir:
        (work_dir / "note").publish_text("é")
        assert (work_dir / "note").read_text() == "é"
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        'a "b", c',
        '"',
        "\\",
        'x\\"',
        "\\N",
        "a\nb",
        "a\r\nb\rc",
        "#1",
        "\xa0é😀",
        "Infinity",
    ]
    values = [(None, text) for text in texts]
    values += [
        (number, None) for number in (0.0, 0.1 + 0.2, -1e-300, 1e22, float("-inf"))
    ]
    column_types = FACT_CSV_SCHEMA | {"value": "double", "value_text": "string"}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    facts = [
        {"xbrl": "acme:a", "value": value, "value_text": text} for value, text in values
    ]

    write_facts(make_df(spark, schema, facts).coalesce(1), str(tmp_path / "facts"))

    reloaded = read_facts(spark, str(tmp_path / "facts"))
    assert rows(reloaded, "value", "value_text") == sort_rows(values)
    with next(tmp_path.glob("facts/*.csv")).open(
        newline="", encoding="utf-8"
    ) as csv_file:
        assert [record[7] for record in csv.reader(csv_file)][: len(texts)] == texts
