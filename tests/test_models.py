"""Test models for holdout accuracy, data leakage, and handling of unusual or missing input."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pitwall.entities import timed_laps
from pitwall.models import lap_anomalies, lap_time, pit_window, queries, race_outcomes
from pitwall.models.race_styles import FEATURE_COLUMNS, cluster_races
from pitwall.sources.lake import read_tables
from pitwall.sql_definitions import sql_definition
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_sorted_rows,
    run_sql,
    table,
)

QUERY_NAMES = (
    "predict_winner",
    "predict_abandonment",
    "predict_pit_stop",
    "predict_next_lap_time",
    "cluster_race_styles",
    "score_lap_anomalies",
)


@pytest.fixture(scope="module")
def large_dir(samples):
    return str(samples / "sf0.1")


def held_out(data_dir, definition, columns):
    races_sql = sql_definition("race_attributes")
    from_clause = f"({sql_definition(definition)}) JOIN ({races_sql}) USING (race_id)"
    holdout_filter = (
        "year IS NOT NULL QUALIFY dense_rank() OVER (ORDER BY year DESC) <= 3"
    )
    return collect_sorted_rows(
        run_sql(data_dir, f"SELECT {columns} FROM {from_clause} WHERE {holdout_filter}")
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir):
    results_df, races_df, qualifying_df = read_tables(
        spark, sample_dir, "results", "races", "qualifying"
    )
    holdout_race_ids = {
        race_id for (race_id,) in held_out(sample_dir, "entries", "race_id")
    }
    is_holdout = F.col("race_id").isin(holdout_race_ids)
    perturbed_position = F.when(is_holdout, F.nullif("number", "grid")).otherwise(
        F.col("position")
    )

    def predict_probabilities(outcomes_df):
        wins_df = race_outcomes.predict_win_probabilities(
            outcomes_df, races_df, qualifying_df
        ).drop("has_won")
        risks_df = race_outcomes.predict_abandon_risks(outcomes_df, races_df).drop(
            "has_abandoned"
        )
        return wins_df.join(risks_df, ["race_id", "driver_id", "year"])

    perturbed_df = results_df.withColumn("position", perturbed_position)
    assert_rows_equal(
        predict_probabilities(perturbed_df),
        collect_sorted_rows(predict_probabilities(results_df)),
        tolerance=1e-8,
    )


@pytest.mark.parametrize(
    ("forecast", "target"),
    [
        (lap_time.next_lap_forecasts, "actual_ms"),
        (pit_window.stop_forecasts, "has_stopped"),
    ],
)
def test_lap_forecast_ignores_current_and_future_laps(
    spark, sample_dir, forecast, target
):
    laps_df, stops_df, races_df = read_tables(
        spark, sample_dir, "lap_times", "pit_stops", "races"
    )
    holdout_race_ids = {
        race_id for (race_id,) in held_out(sample_dir, "timed_laps", "race_id")
    }
    is_future = F.col("race_id").isin(holdout_race_ids) & (F.col("lap") >= 20)
    lap_ms = F.col("milliseconds")
    perturbed_laps_df = laps_df.withColumn(
        "milliseconds", F.when(is_future, lap_ms * 2).otherwise(lap_ms)
    )

    def forecast_through_lap_20(lap_times_df, pit_stops_df):
        return (
            forecast(lap_times_df, pit_stops_df, races_df)
            .filter("lap <= 20")
            .drop(target)
        )

    truncated_laps_df = perturbed_laps_df.filter(~is_future | (F.col("lap") < 25))
    actual_df = forecast_through_lap_20(truncated_laps_df, stops_df.filter(~is_future))
    assert_rows_equal(
        actual_df, collect_sorted_rows(forecast_through_lap_20(laps_df, stops_df))
    )


def test_forecasts_handle_empty_training_set(spark, sample_dir):
    table_names = ("results", "qualifying", "lap_times", "pit_stops", "races")
    results_df, qualifying_df, laps_df, stops_df, races_df = read_tables(
        spark, sample_dir, *table_names
    )
    single_season_df = races_df.withColumn("year", F.lit(2024))
    for forecasts_df, upper_bound in (
        (
            race_outcomes.predict_win_probabilities(
                results_df, single_season_df, qualifying_df
            ),
            1,
        ),
        (race_outcomes.predict_abandon_risks(results_df, single_season_df), 1),
        (pit_window.stop_forecasts(laps_df, stops_df, single_season_df), 1),
        (lap_time.next_lap_forecasts(laps_df, stops_df, single_season_df), 10**7),
    ):
        values = [row[-1] for row in collect_sorted_rows(forecasts_df)]
        assert values and all(0 < value < upper_bound for value in values)


@pytest.mark.parametrize("rates", [[0.5], [0.1, 0.1, 0.1], [0.1, 0.1, 0.9]])
def test_clustering_handles_fewer_distinct_races_than_clusters(spark, rates):
    features_df = spark.createDataFrame(
        [(rate, 2.0, 0.0) for rate in rates], list(FEATURE_COLUMNS)
    )
    clusters = (
        cluster_races(features_df)
        .select("abandon_rate", "cluster")
        .distinct()
        .collect()
    )
    assert len({row.cluster for row in clusters}) == len(clusters) == len(set(rates))


def test_injected_anomalies_are_detected_with_correct_cause(spark):
    rng = Random(2)
    # Maps (driver_id, lap) to (milliseconds added, expected cause).
    injected_anomalies = {
        (1, 10): (-30_000, "timing_fault"),
        (2, 12): (25_000, "timing_fault"),
        (3, 14): (25_000, "incident"),
        (4, 31): (20_000, "incident"),
    }
    laps, stops, expected = [], [], []
    for driver_id in range(1, 11):
        stop_lap = 15 + driver_id
        stops.append((1, driver_id, stop_lap, 21_000))
        for lap in range(1, 41):
            delay_ms, cause = (6_000, "start") if lap == 1 else (0, "normal")
            if lap in (30, 31):
                delay_ms, cause = 30_000, "slowed_field"
            elif lap in (stop_lap, stop_lap + 1):
                delay_ms = 3_000 if lap == stop_lap else 18_000
                cause = "pit_stop"
            anomaly_ms, cause = injected_anomalies.get((driver_id, lap), (0, cause))
            lap_ms = (
                90_000
                + 200 * driver_id
                + rng.randint(-400, 400)
                + delay_ms
                + anomaly_ms
            )
            laps.append(
                (
                    1,
                    driver_id,
                    lap,
                    "1:30.400" if (driver_id, lap) == (2, 12) else None,
                    lap_ms,
                )
            )
            expected.append(
                (driver_id, lap, cause, (driver_id, lap) in injected_anomalies)
            )
    scored_df = lap_anomalies.score_laps(
        make_df(
            spark, "lap_times", table("race_id driver_id lap time milliseconds", *laps)
        ),
        make_df(
            spark, "pit_stops", table("race_id driver_id lap milliseconds", *stops)
        ),
        make_df(spark, "races", []),
    )
    is_anomalous = F.col("anomaly_score") >= lap_anomalies.ANOMALY_THRESHOLD
    assert_rows_equal(
        scored_df.select("driver_id", "lap", "cause", is_anomalous), expected
    )


def test_time_string_mismatch_is_checked_only_on_fastest_duplicates(spark):
    laps = [(1, 1, lap, None, 90_000) for lap in range(1, 21)] + [
        (1, 1, 21, "2:00.000", 120_000),
        (1, 1, 21, "1:30.000", 120_000),
        (1, 1, 22, "2:00.000", 120_000),
        (1, 1, 22, "1:30.000", 125_000),
    ]
    scored_df = lap_anomalies.score_laps(
        make_df(
            spark, "lap_times", table("race_id driver_id lap time milliseconds", *laps)
        ),
        make_df(spark, "pit_stops", []),
        make_df(spark, "races", []),
    )
    slow_laps_df = scored_df.filter("lap > 20").select("lap", "milliseconds", "cause")
    assert_rows_equal(
        slow_laps_df, [(21, 120_000, "timing_fault"), (22, 120_000, "incident")]
    )


@pytest.mark.parametrize(
    ("name", "definition", "columns"),
    [
        ("predict_winner", "entries", "year, if(position = 1, 1, 0)"),
        ("predict_abandonment", "entries", "year, (position IS NULL)::INT"),
        ("predict_pit_stop", "laps_with_stops", "lap, is_pit_lap::INT"),
    ],
    ids=["winner", "abandonment", "pit stop"],
)
def test_every_holdout_row_has_probability(
    outcome, data_dir, name, definition, columns
):
    forecasts = collect_sorted_rows(outcome(name))
    expected = held_out(data_dir, definition, f"race_id, driver_id, {columns}")
    assert [row[:-1] for row in forecasts] == expected
    assert all(0 <= row[-1] <= 1 for row in forecasts)


def test_every_holdout_lap_after_timed_lap_has_forecast(outcome, data_dir):
    forecasts = collect_sorted_rows(outcome("predict_next_lap_time"))
    laps = held_out(data_dir, "timed_laps", "race_id, driver_id, lap, milliseconds")
    next_lap_keys = {
        (race_id, driver_id, lap + 1) for race_id, driver_id, lap, _ in laps
    }
    assert [row[:-1] for row in forecasts] == [
        lap for lap in laps if lap[:3] in next_lap_keys
    ]
    assert all(0 < row[-1] < float("inf") for row in forecasts)


def test_every_race_has_features_and_cluster(outcome, data_dir):
    races = outcome("cluster_race_styles")
    assert set(races["cluster"].to_pylist()) <= {0, 1, 2, 3, 4}
    assert_rows_equal(
        races.drop("cluster"),
        collect_sorted_rows(run_sql(data_dir, sql_definition("race_traits"))),
    )


def test_every_lap_has_anomaly_score(outcome, data_dir):
    scored = outcome("score_lap_anomalies").drop_null()
    assert all(
        0 <= score < float("inf") for score in scored["anomaly_score"].to_pylist()
    )
    laps = run_sql(data_dir, sql_definition("timed_laps")).drop("position")
    assert_rows_equal(scored.select(laps.column_names), collect_sorted_rows(laps))
