"""Tests for enforcing primary and foreign key constraints when publishing tables."""

from __future__ import annotations

import pytest

from pitwall.cli import main
from pitwall.operators import ordered
from pitwall.operators.partitions import ROWS_PER_TASK
from pitwall.quality.keys import enforce_keys
from pitwall.scratch import materialize
from pitwall.sources.lake import Lake
from tests.support import (
    assert_rows_equal,
    session_settings,
    table,
    measure_resource_usage,
    write_lake,
)


def test_rejections_cascade_and_every_row_is_published_or_quarantined(spark, tmp_path):
    laps = [
        (1, 1, 1, 90, "a"),
        *[(1, 1, 1, 80, None)] * 2,
        (1, 1, None, 70, "b"),
        *[(2, 1, 1, 60, "c")] * 2,
    ]
    lake_dir = write_lake(
        tmp_path / "tables",
        circuits=table("circuit_id latitud", (1, -0.0)),
        races=table("race_id circuit_id", (1, 1), (2, 9), (3, None)),
        drivers=table("driver_id", (1,)),
        lap_times=table("race_id driver_id lap milliseconds time", *laps),
    )
    published, quarantine = (
        Lake(spark, str(tmp_path / name), {}) for name in ("sound", "aside")
    )
    main(["enforce-keys", lake_dir, published.root, quarantine.root])

    assert str(published["circuits"].first().latitud) == "-0.0"
    assert_rows_equal(published["races"].select("race_id"), [(1,), (3,)])
    assert_rows_equal(published["lap_times"].select("milliseconds"), [(90,)])
    assert_rows_equal(
        quarantine["lap_times"].select("milliseconds", "reason"),
        [
            (80, "conflict"),
            (80, "copy"),
            (70, "null_key"),
            (60, "orphan"),
            (60, "orphan"),
        ],
    )
    rerun_report = enforce_keys(published, published, quarantine).collect()
    assert len(rerun_report) == 8 and all(
        row.input_rows == row.kept_rows for row in rerun_report
    )


@pytest.mark.parametrize(
    ("max_group_rows", "max_listed"),
    [(1000, 1000), (3, 1000), (3, 0)],
    ids=["no hot keys", "hot keys", "too many hot keys to list"],
)
def test_edge_case_rows_are_classified_consistently_across_group_sizes(
    spark, tmp_path, monkeypatch, max_group_rows, max_listed
):
    nan = float("nan")
    valid_rows = [(1, 1, 1, 2.0, "a"), (1, 2, None, nan, None), (2, 1, 1, None, "")]
    quarantined_rows = [
        (1, 1, 1, 2.0, "a", "copy"),
        (1, 1, 1, 2.0, "a ", "conflict"),
        (1, 1, 1, 2.0, "a ", "copy"),
        (1, 1, 1, 1.0, None, "conflict"),
        *[(1, 1, 0, 1.0, "a", "orphan")] * 2,
        (1, 2, None, nan, None, "copy"),
        (2, 1, 1, 0.5, None, "conflict"),
        (9, 1, 1, 1.0, "a", "orphan"),
        (9, None, 1, 1.0, "a", "null_key"),
        *[(None, None, None, None, None, "null_key")] * 4,
    ]
    columns = "race_id driver_id constructor_id points time"
    lake_dir = write_lake(
        tmp_path / "tables",
        races=table("race_id", (1,), (2,), (2,), (None,)),
        drivers=table("driver_id", (1,), (2,)),
        constructors=table("constructor_id", (1,)),
        results=table(columns, *(row[:-1] for row in quarantined_rows), *valid_rows),
    )
    published, quarantine = (
        Lake(spark, str(tmp_path / name), {}) for name in ("sound", "aside")
    )
    monkeypatch.setattr(ordered, "_MAX_LISTED_KEYS", max_listed)
    with session_settings(spark, {ordered.MAX_GROUP_ROWS: str(max_group_rows)}):
        enforce_keys(Lake(spark, lake_dir), published, quarantine)

    assert_rows_equal(published["results"].select(*columns.split()), valid_rows)
    assert_rows_equal(
        quarantine["results"].select(*columns.split(), "reason"), quarantined_rows
    )
    assert published["lap_times"].isEmpty() and quarantine["lap_times"].isEmpty()


def measure_key_enforcement_usage(spark, base_dir, num_laps, driver_expr, lap_expr):
    """Return the resource usage of enforcing keys on one race's laps in a single partition."""
    tables = dict(
        Lake(spark, write_lake(base_dir / "tables", races=table("race_id", (1,))))
    )
    tables["drivers"] = spark.range(1000).selectExpr("id AS driver_id", "'' AS surname")
    laps_df = spark.range(num_laps, numPartitions=1).selectExpr(
        "1L AS race_id",
        f"{driver_expr} AS driver_id",
        f"{lap_expr} AS lap",
        "id AS milliseconds",
    )
    tables["lap_times"] = materialize(laps_df, "laps")
    lakes = [Lake(spark, str(base_dir / name), {}) for name in ("sound", "aside")]
    with session_settings(
        spark, {ROWS_PER_TASK: "10000", ordered.MAX_GROUP_ROWS: "1000"}
    ):
        return measure_resource_usage(spark, lambda: enforce_keys(tables, *lakes))


def test_memory_per_task_stays_bounded_as_table_grows(spark, tmp_path):
    small_usage, large_usage = (
        measure_key_enforcement_usage(
            spark, tmp_path / str(size), size, "id % 1000", "id DIV 1000"
        )
        for size in (80_000, 480_000)
    )
    assert large_usage.task_bytes < 1.5 * small_usage.task_bytes


def test_hot_key_rows_are_distributed_across_tasks(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        usage = measure_key_enforcement_usage(spark, tmp_path, 40_000, "1L", "1")
    assert usage.task_rows <= 10_000
