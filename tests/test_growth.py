"""Test how memory usage and shuffle volume scale with input size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.analytics.pit_lane import find_undercuts
from pitwall.entities import build_lap_timeline
from pitwall.models.lap_anomalies import score_laps
from pitwall.operators.ordered import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS
from pitwall.operators.partitions import ROWS_PER_TASK
from pitwall.plans.facts import join_races
from pitwall.scratch import materialize, create_scratch_folder
from tests.support import (
    assert_rows_equal,
    make_df,
    session_settings,
    table,
    measure_resource_usage,
)


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


def make_laps_and_pit_stops(spark, races, cars=10, laps=20):
    """Generate lap times and pit stops where each car stops once, within a five-lap window."""
    lap_times_df = spark.range(races * cars * laps).selectExpr(
        f"id DIV {cars * laps} AS race_id",
        f"id DIV {laps} AS driver_id",
        f"int(id % {laps} + 1) AS lap",
        "string(NULL) AS time",
        "int(90000 + pmod(xxhash64(id), 2000)) AS milliseconds",
    )
    return lap_times_df, lap_times_df.filter("lap = 8 + driver_id % 5")


def make_races_df(spark, races):
    return spark.range(races).selectExpr(
        "id AS race_id", "2024 AS year", "id % 3 AS circuit_id"
    )


def run(df):
    df.write.format("noop").mode("append").save()


def test_join_with_small_races_table_avoids_shuffle(spark):
    lap_times_df, _ = make_laps_and_pit_stops(spark, races=2000)
    usage = measure_resource_usage(
        spark, lambda: run(join_races(lap_times_df, make_races_df(spark, 2000)))
    )
    assert usage.shuffled_bytes == 0


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_join_races_fans_out_on_duplicate_keys_and_drops_unmatched_laps(
    spark, threshold
):
    laps_df = spark.sql(
        "FROM VALUES (1, 1), (2, 1), (2, 1), (3, 1), (NULL, 1) AS laps(race_id, lap)"
    )
    races_df = spark.createDataFrame(
        [(1, 2023, 7), (1, 2024, 7), (2, None, None), (4, 2024, 8), (None, 2024, 9)],
        "race_id bigint, year int, circuit_id bigint",
    )
    expected = [
        (1, 1, 2023, 7),
        (1, 1, 2024, 7),
        (2, 1, None, None),
        (2, 1, None, None),
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows_equal(join_races(laps_df, races_df), expected)


@pytest.mark.parametrize("cars", [10, 1000], ids=["small fields", "oversized fields"])
def test_find_undercuts_bounds_rows_per_task(spark, cars):
    lap_times_df, pit_stops_df = make_laps_and_pit_stops(
        spark, races=2000 // cars, cars=cars
    )
    settings = {
        ROWS_PER_TASK: "1000",
        MAX_GROUP_ROWS: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        usage = measure_resource_usage(
            spark, lambda: run(find_undercuts(pit_stops_df, lap_times_df))
        )
    assert usage.task_rows <= 2_000


def test_find_undercuts_shuffles_less_than_lap_timeline(spark):
    lap_times_df, pit_stops_df = (
        materialize(df, "season") for df in make_laps_and_pit_stops(spark, races=500)
    )
    timeline_usage = measure_resource_usage(
        spark, lambda: run(build_lap_timeline(lap_times_df, pit_stops_df))
    )
    undercut_usage = measure_resource_usage(
        spark, lambda: run(find_undercuts(pit_stops_df, lap_times_df))
    )
    assert undercut_usage.shuffled_bytes < timeline_usage.shuffled_bytes


def test_duplicate_pit_stops_do_not_cause_task_skew(spark):
    lap_times_df, pit_stops_df = make_laps_and_pit_stops(spark, races=2)
    duplicates_df = spark.range(2 * DEFAULT_MAX_GROUP_ROWS).selectExpr(
        "0L AS race_id",
        "0L AS driver_id",
        "8 AS lap",
        "'' AS time",
        "1 AS milliseconds",
    )
    usage = measure_resource_usage(
        spark,
        lambda: run(find_undercuts(pit_stops_df.union(duplicates_df), lap_times_df)),
    )
    assert usage.task_rows <= 2_000


@pytest.mark.parametrize(
    "limit", ["100", "20", "1"], ids=["ordinary", "mixed", "oversized"]
)
def test_undercuts_on_dirty_data_are_independent_of_group_size_limit(spark, limit):
    laps = [(1, 1, lap, 100) for lap in range(1, 10)]
    laps += [(1, 2, 1, 101), *((1, 2, lap, 99) for lap in range(2, 10))]
    laps += [
        (1, 2, 1, 500),
        (1, 2, 2, 0),
        (1, 2, 3, None),
        (1, 2, 0, 7),
        (1, None, 1, 100),
    ]
    laps += [
        (2, 1, 1, 100),
        (2, 2, 1, 100),
        (2, 3, 1, 105),
        (2, 1, 4, 100),
        (None, 1, 1, 1),
    ]
    stops = [*[(1, 2, 2)] * 2, (1, 1, 7), (1, 1, None), (None, 1, 2), (3, 1, 2)]
    stops += [(2, 1, 3), (2, 2, 2), (2, 3, 2)]
    # The rival pits six laps later, which is outside the undercut window.
    laps += [(4, 1, 1, 100), (4, 2, 1, 101)]
    stops += [(4, 2, 2), (4, 1, 8)]
    lap_times_df = make_df(
        spark, "lap_times", table("race_id driver_id lap milliseconds", *laps)
    )
    pit_stops_df = make_df(spark, "pit_stops", table("race_id driver_id lap", *stops))
    expected = [(1, 2, 2, 1, 7, 1, -6, True), (2, 2, 2, 1, 3, 0, None, None)]
    with session_settings(spark, {MAX_GROUP_ROWS: limit}):
        assert_rows_equal(find_undercuts(pit_stops_df, lap_times_df), expected)


def test_lap_timeline_partitions_are_sized_by_row_count(spark):
    with session_settings(spark, {ROWS_PER_TASK: "1000"}):
        laps_df = build_lap_timeline(*make_laps_and_pit_stops(spark, races=200))
        partition_counts = [
            row[1] for row in laps_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_counts) == 40_000
    assert max(partition_counts) <= 2_000


def test_score_laps_has_bounded_shuffle_overhead_over_lap_timeline(spark):
    lap_times_df, pit_stops_df = (
        materialize(df, "season") for df in make_laps_and_pit_stops(spark, races=2000)
    )
    races_df = spark.range(2000).selectExpr("id AS race_id", "id % 3 AS circuit_id")
    # The races table fits under this broadcast threshold, but the laps table does not.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        timeline_usage = measure_resource_usage(
            spark, lambda: run(build_lap_timeline(lap_times_df, pit_stops_df))
        )
        scoring_usage = measure_resource_usage(
            spark, lambda: run(score_laps(lap_times_df, pit_stops_df, races_df))
        )
    assert scoring_usage.shuffled_bytes < 3 * timeline_usage.shuffled_bytes
