"""Query entry points that run the models on a directory of tables.

Forecast models are trained on all but the latest three seasons, and return predictions for those
held-out seasons alongside the actual outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.models import (
    lap_anomalies,
    lap_time,
    pit_window,
    race_outcomes,
    race_styles,
)
from pitwall.sources.lake import read_tables

_LAP_TABLES = ("lap_times", "pit_stops", "races")


def predict_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each starter's win probability from pre-race features."""
    tables = read_tables(spark, data_dir, "results", "races", "qualifying")
    return race_outcomes.predict_win_probabilities(*tables)


def predict_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each starter's abandonment probability from team, circuit, driver and grid slot."""
    return race_outcomes.predict_abandon_risks(
        *read_tables(spark, data_dir, "results", "races")
    )


def predict_next_lap_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lap's time from the earlier laps of the race."""
    return lap_time.next_lap_forecasts(*read_tables(spark, data_dir, *_LAP_TABLES))


def predict_pit_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a car pits on each lap from the earlier laps of the race."""
    return pit_window.stop_forecasts(*read_tables(spark, data_dir, *_LAP_TABLES))


def cluster_race_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group races into five clusters by attrition, pit activity and disruption."""
    tables = read_tables(spark, data_dir, "results", "pit_stops", "lap_times")
    return race_styles.cluster_races(race_styles.race_traits(*tables))


def score_lap_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lap's anomaly score and cause, such as a fault, incident, stop or slowdown."""
    return lap_anomalies.score_laps(*read_tables(spark, data_dir, *_LAP_TABLES))
