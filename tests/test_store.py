"""Tests for atomic multi-table publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, create_df, write_table
from tillhouse.session import run_concurrently
from tillhouse.sources import scratch
from tillhouse.sources.store import PublishConflict, TableStore
from tillhouse.tables import LONG, TEXT, Table, schema

UNPARTITIONED_TABLE = Table("plain", schema(id=LONG, part=TEXT), id_column="id")
PARTITIONED_TABLE = Table("divided", UNPARTITIONED_TABLE.schema, {"part": "part"}, "id")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, UNPARTITIONED_TABLE.schema)


def ids(store: TableStore, table: Table, partitions=None) -> list[int]:
    return sorted(row.id for row in store.read(table, partitions).collect())


def test_publish_is_atomic_across_tables(store, rows):
    store.append(UNPARTITIONED_TABLE, rows((1, "a")))
    store.append(PARTITIONED_TABLE, rows((2, "a")))
    old_snapshot = store.reopen()
    store.publish()
    assert (
        ids(old_snapshot, UNPARTITIONED_TABLE),
        ids(old_snapshot, PARTITIONED_TABLE),
    ) == ([], [])
    assert (
        ids(store.reopen(), UNPARTITIONED_TABLE),
        ids(store.reopen(), PARTITIONED_TABLE),
    ) == ([1], [2])


def test_reader_snapshot_is_isolated_from_overwrite(store, rows):
    store.append(UNPARTITIONED_TABLE, rows((1, "a")))
    store.publish()
    reader = store.reopen()
    store.overwrite(
        UNPARTITIONED_TABLE,
        store.read(UNPARTITIONED_TABLE).withColumn("id", F.col("id") + 1),
    )
    store.publish()
    assert (
        ids(reader, UNPARTITIONED_TABLE),
        ids(store.reopen(), UNPARTITIONED_TABLE),
    ) == ([1], [2])


def test_reading_partially_overwritten_data_evaluates_partition_expression_once(
    store, rows, tmp_path
):
    table = Table("cased", UNPARTITIONED_TABLE.schema, {"level": "upper(part)"})
    existing_rows = [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    store.adopt(
        table, write_table(tmp_path / "held.parquet", existing_rows, table.schema)
    )
    store.overwrite(table, rows((5, "a")), ["A", "D"])
    assert store.partitions(table) == {"A", "B", "C"}
    assert (ids(store, table, ["A", "B"]), ids(store, table, ["D"])) == ([2, 5], [])
    plan_lines = get_executed_plan(store.read(table, ["A", "B"])).splitlines()
    assert [line.count("upper(") for line in plan_lines if " Filter " in line] == [1]


def test_second_concurrent_writer_raises_publish_conflict(store, rows):
    concurrent_writer = store.reopen()
    concurrent_writer.append(UNPARTITIONED_TABLE, rows((1, "a")))
    store.publish()
    with pytest.raises(PublishConflict):
        concurrent_writer.publish()
    assert ids(store.reopen(), UNPARTITIONED_TABLE) == []


@pytest.mark.parametrize("tasks", [None, 3])
def test_overwrite_replaces_only_specified_partitions(store, rows, tasks):
    special_chars = "a/b=c %41+ñ"
    store.append(
        PARTITIONED_TABLE, rows((1, "007"), (2, special_chars), (3, ""), (4, "gone"))
    )
    store.overwrite(
        PARTITIONED_TABLE, rows((5, special_chars)), [special_chars, "gone"], tasks
    )
    assert set(store.read(PARTITIONED_TABLE).collect()) == {
        (1, "007"),
        (3, ""),
        (5, special_chars),
    }
    assert ids(store, PARTITIONED_TABLE, [""]) == [3]


def test_external_files_are_read_but_never_modified(store, rows, tmp_path):
    path = Path(
        write_table(
            tmp_path / "old.parquet", [(1, "a"), (9, "b")], UNPARTITIONED_TABLE.schema
        )
    )
    original_bytes = path.read_bytes()
    store.adopt(PARTITIONED_TABLE, str(path))
    assert (store.last_id(PARTITIONED_TABLE), ids(store, PARTITIONED_TABLE, ["a"])) == (
        9,
        [1],
    )
    assert store.overwrite(PARTITIONED_TABLE, rows((10, "b")), ["b"]) == 1
    assert ids(store, PARTITIONED_TABLE) == [1, 10]
    assert store.compact(PARTITIONED_TABLE) == 2
    assert ids(store, PARTITIONED_TABLE) == [1, 10]
    assert path.as_uri() not in store.read(PARTITIONED_TABLE).inputFiles()
    assert path.read_bytes() == original_bytes


def test_snapshot_diff_reports_written_and_deleted_partitions(store, rows, tmp_path):
    external_path = write_table(
        tmp_path / "old.parquet", [(1, "a"), (2, "b")], UNPARTITIONED_TABLE.schema
    )
    store.adopt(PARTITIONED_TABLE, external_path)
    store.append(PARTITIONED_TABLE, rows((3, "c")))
    store.publish()
    store.overwrite(PARTITIONED_TABLE, rows((4, "d")), ["b"])
    store.publish()
    first_snapshot = TableStore(store.spark, store.root, version=1)
    assert (
        ids(first_snapshot, PARTITIONED_TABLE),
        ids(store.reopen(), PARTITIONED_TABLE),
    ) == ([1, 2, 3], [1, 3, 4])
    assert store.reopen().tables == [PARTITIONED_TABLE]
    assert store.differing_partitions(PARTITIONED_TABLE, first_snapshot) == {"b", "d"}


def test_last_id_is_preserved_after_rows_are_deleted(store, rows):
    store.append(UNPARTITIONED_TABLE, rows((7, "a")))
    store.overwrite(UNPARTITIONED_TABLE, rows())
    store.publish()
    assert store.reopen().last_id(UNPARTITIONED_TABLE) == 7


def test_append_raises_on_missing_column(store, spark):
    with pytest.raises(ValueError, match="part"):
        store.append(UNPARTITIONED_TABLE, spark.range(1))


@pytest.mark.parametrize(
    ("table", "moved", "files"),
    [(UNPARTITIONED_TABLE, 4, 1), (PARTITIONED_TABLE, 3, 2)],
)
def test_compaction_preserves_rows_and_reduces_file_count(
    store, rows, table, moved, files
):
    for row in [(1, "a"), (2, "a"), (3, "a"), (4, "b")]:
        store.append(table, rows(row))
    assert store.compact(table) == moved
    assert store.compact(table) == 0
    assert ids(store, table) == [1, 2, 3, 4]
    assert len(store.read(table).inputFiles()) == files
    unused_dirs = store.unused_folders(table)
    assert len(unused_dirs) == moved and all(
        Path(directory).is_dir() for directory in unused_dirs
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.scratch_scope(spark):
        (path,) = run_concurrently(
            spark, lambda: Path(scratch.new_scratch_path(spark, "passing"))
        )
        spark.range(3).write.parquet(str(path))
    assert not path.exists()
    assert unscoped_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: "hdfs:///x"}, sparkContext=context
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///x"
