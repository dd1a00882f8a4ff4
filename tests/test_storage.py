"""Tests for scratch storage, the data lake and versioned tables."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from pitwall import filesystem, scratch
from pitwall.filesystem import exists
from pitwall.sources.lake import Lake
from pitwall.sources.versioned import AppendLog, KeyedTable
from tests.support import (
    assert_rows_equal,
    count_scanned_rows,
    session_settings,
    write_files,
)

SCHEMA = "key int, value int"


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    folder = (
        spark.conf.get(scratch.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        folder.removeprefix("file:") in file for file in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    before = scratch.create_scratch_folder(spark, "before")
    with scratch.scratch_scope():
        inside = scratch.create_scratch_folder(spark, "inside")
    after = scratch.create_scratch_folder(spark, "after")
    assert [exists(spark, folder) for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_loop_state_retains_only_latest_iteration(spark):
    loop_state = scratch.LoopState("numbers")
    first_df = loop_state.store(spark.range(2))
    first_files = first_df.inputFiles()
    assert_rows_equal(
        loop_state.store(first_df.selectExpr("id + 1 AS id")), [(1,), (2,)]
    )
    assert not any(exists(spark, file) for file in first_files)


def test_replacing_table_does_not_affect_other_tables(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake [1]"))
    lake.replace("a", spark.range(3))
    lake.replace("b", spark.range(2))
    lake.replace("a", spark.range(1))
    assert {name: df.count() for name, df in lake.items()} == {"a": 1, "b": 2}


def test_failed_write_preserves_existing_table(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.replace("a", spark.range(2))
    with pytest.raises(Exception, match="lost the disk"):
        lake.replace(
            "a",
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('lost the disk'), id) id"
            ),
        )
    assert_rows_equal(lake["a"], [(0,), (1,)])
    assert_rows_equal(lake.replace("a", lake["a"].filter("id > 0")), [(1,)])
    assert [spark.read.parquet(path).count() for path in lake.superseded_paths()] == [2]


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 2])
def test_table_stays_readable_after_interrupted_swap(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    lake = Lake(spark, str(tmp_path))
    lake.replace("a", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        moves = iter([filesystem.move] * moves_before_the_stop)
        patch.setattr(filesystem, "move", lambda *args: next(moves)(*args))
        lake.replace("a", spark.range(2))
    assert [df.count() for df in lake.values()] == [
        2 if moves_before_the_stop == 2 else 1
    ]
    assert lake.replace("a", spark.range(3)).count() == lake["a"].count() == 3


def test_sql_session_exposes_only_its_lake_parquet_tables(spark, tmp_path):
    lake = Lake(
        spark, write_files(tmp_path, {"notes.txt": "", "logs/a.txt": "", ".index": ""})
    )
    lake.replace("lap counts", spark.range(4))
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        session = lake.sql_session()
    result_df = session.sql("SELECT count(*), current_timezone() FROM `lap counts`")
    assert_rows_equal(result_df, [(4, "Asia/Tokyo")])
    assert [view.viewName for view in session.sql("SHOW VIEWS").collect()] == [
        "lap counts"
    ]
    for other_session in (spark, Lake(spark, str(tmp_path / "missing")).sql_session()):
        assert other_session.sql("SHOW VIEWS").isEmpty()


def test_sql_session_skips_startup_only_configs(spark, tmp_path):
    # A builder's getOrCreate() writes even startup-only configs into an existing session.
    parent = spark.newSession()
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "7g"
    )
    parent.conf.set("spark.pitwall.rowsPerTask", "7")
    assert (
        Lake(parent, str(tmp_path)).sql_session().conf.get("spark.pitwall.rowsPerTask")
        == "7"
    )


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b", "_hidden"])
def test_lake_path_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="Not a table name"):
        Lake(spark, str(tmp_path)).path(name)


def test_append_log_commit_is_idempotent_per_version(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(log.read(), [])
    for version in (0, 0, 1, 0):
        log.commit(version, rows(spark, (1, version)))
    assert_rows_equal(log.read(), [(1, 0), (1, 1)])
    assert_rows_equal(log.read(before=1), [(1, 0)])


def test_commit_replaces_all_rows_for_its_keys_without_rewriting_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(0, rows(spark, (1, 1), (1, 2), (2, 3), (2, 3), (3, 4), (None, 5)))
    first_files = set(table.read().inputFiles())
    table.commit(
        1, rows(spark, (1, None), (4, 6)), clear=rows(spark, (1, 0), (3, 0), (None, 0))
    )
    assert_rows_equal(table.read(), [(1, None), (2, 3), (2, 3), (4, 6), (None, 5)])
    assert_rows_equal(
        table.lookup(rows(spark, (1, 0), (3, 0)).select("key")), [(1, None)]
    )
    assert first_files < set(table.read().inputFiles())


def test_failed_commit_preserves_existing_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(0, rows(spark, (1, 1)))
    value = F.when(F.col("id") == 7, F.raise_error("lost the disk")).otherwise(9)
    with pytest.raises(Exception, match="lost the disk"):
        table.commit(
            1, spark.range(8).select(F.col("id").alias("key"), value.alias("value"))
        )
    assert_rows_equal(table.read(), [(1, 1)])
    table.commit(1, rows(spark, (1, 2)))
    assert_rows_equal(table.read(), [(1, 2)])


def test_upsert_ignores_stale_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(0, rows(spark, (1, 5), (1, 4), (2, 5)), ["value"])
    table.upsert(1, rows(spark, (1, 3), (2, 6)), ["value"])
    assert_rows_equal(table.read(), [(1, 5), (2, 6)])


def test_compaction_preserves_table_contents(spark, tmp_path):
    rng, expected = Random(5), {}
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for version in range(19):
        updates = dict.fromkeys(rng.sample(range(30), 2 if version else 30), version)
        deleted_key = rng.randrange(30)
        table.commit(
            version, rows(spark, *updates.items()), clear=rows(spark, (deleted_key, 0))
        )
        expected.pop(deleted_key, None)
        expected |= updates
    assert_rows_equal(table.read(), expected.items())
    layers_read = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded = {Path(path).name for path in table.superseded_paths()}
    assert (
        len(layers_read) == 4 and len(superseded) == 16 and not layers_read & superseded
    )


def test_lookup_scan_stays_bounded_when_table_grows_tenfold(spark, tmp_path):
    schema = "race_id string, driver_id string, lap string"
    key = ["race_id", "driver_id", "lap"]
    keys_df = spark.createDataFrame(
        [("1", "3", "7"), ("new", "1", "1"), ("95", "2", "2")], schema
    )

    def measure_lookup_scan(races):
        table = KeyedTable(spark, str(tmp_path / str(races)), schema, key)
        lap_exprs = (
            f"id % {races} race_id",
            f"id div {races} % 20 driver_id",
            f"id div {20 * races} lap",
        )
        table.commit(0, spark.range(races * 1_000).selectExpr(*lap_exprs))
        assert table.lookup(keys_df).count() == 2
        return count_scanned_rows(table.lookup(keys_df))

    small_scan_rows = measure_lookup_scan(100)
    large_scan_rows = measure_lookup_scan(1_000)
    assert 0 < small_scan_rows <= 10_000 and large_scan_rows <= 10_000
