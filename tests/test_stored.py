from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from slopewise.maintenance.upserts import KeyedTable
from slopewise.sources import stored
from slopewise.sources.files import VersionedJsonStore
from slopewise.sources.stored import StoredTable, by_month
from slopewise.sources.workspace import materialize, new_workspace, get_checkpoint_root
from tests.failures import stop_before_commit

SCHEMA = "key int, day date, y int"
APRIL, MAY = date(2019, 4, 30), date(2019, 5, 1)
ROWS = {(1, APRIL, 10), (None, MAY, 20), (2, MAY, 30), (3, None, 40)}


@pytest.fixture
def table(spark, frame, tmp_path) -> StoredTable:
    table = StoredTable(spark, str(tmp_path), by_month("day"))
    table.overwrite(frame(SCHEMA, ROWS), stage="first")
    return table


def collect_row_set(frame) -> set[tuple]:
    return set(map(tuple, frame.collect()))


def test_rows_are_written_and_read_by_partition(table):
    assert table.partitions() == ["2019-04-01", "2019-05-01", "null"]
    assert collect_row_set(table.read()) == ROWS
    assert collect_row_set(table.read([date(2019, 4, 1)])) == {(1, APRIL, 10)}
    assert table.read(["1999-01-01"]).columns == ["key", "day", "y"]


def test_merge_does_not_rewrite_unaffected_partitions(table, frame):
    april_files = table.read(["2019-04-01"]).inputFiles()
    affected_df = table.with_stored_neighbours(
        frame(SCHEMA, [(None, MAY, 21), (4, MAY, 50)])
    )
    table.replace_partitions(
        affected_df.groupBy("key", "day").agg(F.max("y").alias("y"))
    )
    assert collect_row_set(table.read()) == ROWS - {(None, MAY, 20)} | {
        (None, MAY, 21),
        (4, MAY, 50),
    }
    assert table.read(["2019-04-01"]).inputFiles() == april_files


def test_insert_missing_skips_existing_keys_including_null(table, frame):
    source_df = frame(SCHEMA, [(None, MAY, 21), (4, MAY, 50)])
    assert not any(
        "2019-04-01" in file for file in table.lacking(source_df, ["key"]).inputFiles()
    )
    for _ in range(2):
        table.insert_missing(source_df, ["key"])
    assert (collect_row_set(table.read()), table.read().count()) == (
        ROWS | {(4, MAY, 50)},
        5,
    )


def test_append_compacts_fragmented_partition(table, frame, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    new_rows = [(8, MAY, 80), (9, MAY, 90)]
    for row in new_rows:
        table.append(frame(SCHEMA, [row]))
    assert (collect_row_set(table.read()), table.read().count()) == (
        ROWS | set(new_rows),
        6,
    )
    assert len(table.read([MAY]).inputFiles()) == 1


def test_replace_partitions_can_clear_partitions(table, frame):
    table.replace_partitions(frame(SCHEMA, []), emptied=["2019-05-01", "null"])
    assert collect_row_set(table.read()) == {(1, APRIL, 10)}


def test_uncommitted_write_leaves_rows_and_metadata_unchanged(table, frame):
    with stop_before_commit(1):
        table.append(frame(SCHEMA, [(9, MAY, 90)]), stage="second")
    assert (collect_row_set(table.read()), table.notes()) == (ROWS, {"stage": "first"})
    table.append(frame(SCHEMA, [(9, MAY, 90)]), stage="second")
    assert (table.read().count(), table.notes()) == (5, {"stage": "second"})


def test_existing_read_keeps_snapshot_and_new_read_sees_latest_version(
    spark, table, frame
):
    old_df = table.read()
    other_handle = StoredTable(spark, table.path, table.partition_by)
    table.overwrite(frame(SCHEMA, [(5, MAY, 1)]))
    assert (collect_row_set(old_df), collect_row_set(other_handle.read())) == (
        ROWS,
        {(5, MAY, 1)},
    )


def test_replaced_folders_are_listed_as_obsolete_but_not_deleted(table, frame):
    table.replace_partitions(frame(SCHEMA, [(5, MAY, 1)]))
    [obsolete_dir] = map(Path, table.obsolete_folders())
    assert obsolete_dir.name == "part=2019-05-01" and obsolete_dir.exists()
    assert not any(str(obsolete_dir) in file for file in table.read().inputFiles())


def test_append_rejects_mismatched_partitioning(spark, table, frame):
    with pytest.raises(ValueError, match="partitioned by"):
        StoredTable(spark, table.path).append(frame(SCHEMA, ROWS))


def test_schema_change_requires_overwrite(table, frame):
    renamed_df = frame("key int, day date, z int", [(5, MAY, 1)])
    for write in (table.append, table.replace_partitions):
        with pytest.raises(ValueError, match="other columns"):
            write(renamed_df)
    table.overwrite(renamed_df)
    assert table.read().columns == ["key", "day", "z"]


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    VersionedJsonStore(spark, str(tmp_path)).publish(1, "first")
    with pytest.raises(FileExistsError):
        VersionedJsonStore(spark, str(tmp_path)).publish(1, "second")
    store = VersionedJsonStore(spark, str(tmp_path))
    assert (store.latest(), store.read(1)) == (1, "first")


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert new_workspace(spark, "trial").startswith(root)
    existing_checkpoints = set(Path(root).rglob("rdd-*"))
    checkpointed_df = materialize(spark.range(3))
    assert (
        set(Path(root).rglob("rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_upserts_append_until_compaction_drops_superseded_rows(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    table = KeyedTable(StoredTable(spark, str(tmp_path)), ["key"])
    expected, stored_row_counts = {}, []
    for rows in (
        [(None, 9), (1, 9), (2, 9)],
        [(None, 5)],
        [(1, 3), (3, 3)],
        [(3, None)],
    ):
        table.upsert(frame("key int, y int", rows))
        expected |= dict(rows)
        actual = table.read().collect()
        assert (dict(actual), len(actual)) == (expected, len(expected))
        stored_row_counts.append(table.stored.read().count())
    assert stored_row_counts == [3, 4, 4, 5]
