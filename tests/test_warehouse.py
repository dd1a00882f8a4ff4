"""Tests for fact tables, JDBC loads, the derived table catalog and incremental loads."""

from __future__ import annotations

from dataclasses import replace
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from pitwall.plans.deliveries import DeliveredTable
from pitwall.plans.facts import build_results_fact
from pitwall.plans.incremental_fact import IncrementalFact
from pitwall.plans.stages import scan_parquet_views
from pitwall.sources import jdbc
from pitwall.sources.lake import Lake
from pitwall.sources.scratch_database import (
    SCRATCH_DATABASE_URL,
    embedded_database,
    scratch_database,
)
from pitwall.specs import SPECS
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_df,
    session_settings,
    make_source_object,
    table,
)

TEXTS = [
    None,
    "",
    "\\N",
    " padded ",
    'a "b", c',
    '"',
    "two\r\nlines",
    "é😀",
    "long " * 20_000,
]
HISTORY = {
    "circuits": table("circuit_id", (1,)),
    "races": table("race_id year circuit_id", (1, 2020, 1), (2, 2021, 2), (3, 2022, 1)),
    "drivers": table("driver_id", (1,), (2,)),
    "constructors": table("constructor_id name", (1, "Old"), (2, "Other")),
    "results": table(
        "result_id race_id driver_id constructor_id",
        (1, 1, 1, 1),
        (2, 2, 1, 2),
        (3, 3, 2, 2),
    ),
    "qualifying": table(
        "qualify_id race_id driver_id", (1, 1, 1), (2, 2, 1), (3, 3, 2)
    ),
}


@pytest.fixture(scope="module")
def database(tmp_path_factory):
    return embedded_database(str(tmp_path_factory.mktemp("it's") / "db"), "racing")


def make_dfs(spark, tables):
    return {name: make_df(spark, name, rows) for name, rows in tables.items()}


@pytest.mark.parametrize(
    "changes",
    [{}, {"bulk_load": None}, {"staging_dir": None}],
    ids=["bulk load", "staged inserts", "direct inserts"],
)
def test_load_replaces_table_and_preserves_values(spark, database, changes):
    keys = [None, -(2**63), -5, 0, 1, 2, 3, 3, 2**63 - 1]
    rows = list(zip(keys, TEXTS, strict=True))
    target_db = replace(database, **changes)
    jdbc.replace_table(spark.range(3), target_db, "texts")
    jdbc.replace_table(
        spark.createDataFrame(rows, "id bigint, text string"), target_db, "texts"
    )
    assert_rows_equal(jdbc.read_table(spark, target_db, "texts", split_by="id"), rows)


def test_staging_failure_preserves_existing_table(spark, database, tmp_path):
    jdbc.replace_table_staged(spark.range(2), database, "numbers", str(tmp_path))
    failing_df = spark.range(8).select(
        F.expr("if(id = 7, raise_error('no space'), id) AS id")
    )
    with pytest.raises(Exception, match="no space"):
        jdbc.replace_table_staged(failing_df, database, "numbers", str(tmp_path))
    assert_rows_equal(jdbc.read_table(spark, database, "numbers"), [(0,), (1,)])
    jdbc.replace_table_staged(spark.range(5, 6), database, "numbers", str(tmp_path))
    assert_rows_equal(jdbc.read_table(spark, database, "numbers"), [(5,)])


def test_failed_direct_load_preserves_existing_table(spark, database):
    direct_db = replace(database, staging_dir=None)
    jdbc.replace_table(spark.range(2), direct_db, "numbers")
    failing_df = spark.range(8).select(
        F.expr("if(id = 7, raise_error('no space'), id) AS id")
    )
    with pytest.raises(Exception, match="no space"):
        jdbc.replace_table(failing_df, direct_db, "numbers")
    assert_rows_equal(jdbc.read_table(spark, direct_db, "numbers"), [(0,), (1,)])


def test_range_partitions_are_balanced_despite_skew_and_outliers(spark, database):
    ids = [None, -(2**63), 2**63 - 1, *range(3_000), *range(2**62, 2**62 + 1_000)]
    jdbc.replace_table(
        spark.createDataFrame([(n,) for n in ids], "id bigint"), database, "ids"
    )
    df = jdbc.read_table(spark, database, "ids", split_by="id")
    assert_rows_equal(df, [(n,) for n in ids])
    sizes = sorted(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sizes[0] == 1 and sizes[1:] == pytest.approx([1_000] * 4, abs=100)


def test_staged_files_load_concurrently_when_supported(spark, database, monkeypatch):
    barrier = Barrier(database.connections, timeout=60)
    monkeypatch.setattr(jdbc, "_execute", lambda *args: barrier.wait())
    df = spark.range(0, 80, 1, 2 * database.connections)
    jdbc.replace_table(df, replace(database, concurrent_loads=True), "numbers")
    assert not barrier.broken


def test_duplicate_inserts_from_task_retry_are_detected(spark, database, monkeypatch):
    original_overwrite, attempts = jdbc._overwrite, []

    def duplicate_on_first_attempt(df, *args):
        original_overwrite(df if attempts else df.union(df), *args)
        attempts.append(args)

    monkeypatch.setattr(jdbc, "_overwrite", duplicate_on_first_attempt)
    jdbc.replace_table(spark.range(2), replace(database, staging_dir=None), "numbers")
    assert_rows_equal(jdbc.read_table(spark, database, "numbers"), [(0,), (1,)])


def test_database_repr_does_not_expose_password(spark):
    # The URL and password are dummy test values.
    url = "jdbc:example://db.example/racing?password=made-up"
    with session_settings(spark, {SCRATCH_DATABASE_URL: url}):
        configured_db = scratch_database(spark, "racing")
    assert configured_db.url == url
    assert "made-up" not in repr(
        replace(configured_db, options={"password": "made-up"})
    )


def test_results_fact_prunes_unused_columns(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(build_results_fact(Lake(spark, sample_dir)))
    assert "ReadSchema: struct<driver_id:bigint>" in plan
    assert "url" not in plan and "NestedLoop" not in plan


def test_merge_keeps_latest_delivered_row_and_is_idempotent(spark, tmp_path):
    files = [
        make_source_object("results/z.json", '{"resultId": 1, "laps": 1}', minutes=0),
        make_source_object(
            "results/a.json", '{"resultId": 1, "laps": 2}\n{"laps": 9}', minutes=1
        ),
        make_source_object(
            "results/b.json",
            '{"resultId": 1, "laps": 3}\n{"resultId": 7}\n{"resultId": 1, "laps": 4}',
            minutes=1,
        ),
    ]
    target = DeliveredTable(spark, str(tmp_path), SPECS["results"], ["result_id"])
    target.create(
        make_df(spark, "results", table("result_id laps", (1, 0), (1, 0), (None, 5)))
    )
    for action in ("inserted", "replaced"):
        merged_df = target.merge(make_df(spark, "source_objects", files))
        assert_rows_equal(
            merged_df.select("result_id", "laps", "merge_action"),
            [(1, 4, "replaced"), (7, None, action), (None, 5, "kept")],
        )
    rejected_df = target.rejected.read().select("object_key", "record_no", "laps")
    assert_rows_equal(rejected_df, [("results/a.json", 1, 9)])


def test_refresh_propagates_parent_changes_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    def read_constructor_names(fact):
        return fact.read().select("result_id", "constructor_name")

    fact = IncrementalFact(spark, str(tmp_path))
    fact.create(make_dfs(spark, HISTORY))
    # Simulate a cluster failure after the delivery is stored but before the fact is committed.
    monkeypatch.setattr(fact.fact, "commit", lambda *args, **kwargs: None)
    fact.apply(
        make_dfs(spark, {"constructors": table("constructor_id name", (1, "New"))})
    )
    assert_rows_equal(read_constructor_names(fact), [(1, "Old"), (3, "Other")])

    restarted = IncrementalFact(spark, str(tmp_path))
    delivery = {
        "circuits": table("circuit_id", (1,), (2,), (2,), (None,)),
        "qualifying": table("qualify_id race_id driver_id", (3, 3, 1)),
    }
    for _ in range(2):
        restarted.apply(make_dfs(spark, delivery))
        assert_rows_equal(read_constructor_names(restarted), [(1, "New"), (2, "Other")])
    assert restarted.fact.keys_written(since=restarted.fact.next_version - 1).isEmpty()
