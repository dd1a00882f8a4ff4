"""Driver career statistics across all seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.entities import deduplicate_entries, with_race_columns
from pitwall.operators.ordered import count_before, sum_before, with_running_aggregates
from pitwall.operators.rows import min_per_key


def summarize_careers(
    drivers: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Return starts, wins, teams, laps and key dates per driver, including those with no starts."""
    entries = deduplicate_entries(results, "position", "constructor_id", "laps")
    is_win = F.col("position") == 1
    career_totals = (
        with_race_columns(entries, races, "race_date", required=False)
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("starts"),
            F.count_if(is_win).alias("wins"),
            F.count_distinct("constructor_id").alias("teams"),
            F.sum("laps").alias("total_laps"),
            F.min("race_date").alias("first_race_date"),
            F.max("race_date").alias("last_race_date"),
            F.min(F.when(is_win, F.col("race_date"))).alias("first_win_date"),
        )
    )
    return (
        min_per_key(drivers, ["driver_id"], "driver_birthdate")
        .join(career_totals, "driver_id", "left")
        .fillna(0, ["starts", "wins", "teams", "total_laps"])
        .withColumn(
            "age_days_at_first_win", F.datediff("first_win_date", "driver_birthdate")
        )
        .drop("first_win_date", "driver_birthdate")
    )


def compute_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Split each driver's career into streaks of consecutive finishes or abandonments."""
    is_finished = F.col("position").isNotNull()
    entries = with_running_aggregates(
        with_race_columns(deduplicate_entries(results, "position"), races, "race_date"),
        ["driver_id"],
        ["race_date", "race_id"],
        {"earlier": count_before(), "finishes": sum_before(is_finished.cast("int"))},
        census=results,
    )
    # Gaps and islands: the count of prior starts with the opposite outcome is constant per streak.
    streak_key = F.when(is_finished, F.col("earlier") - F.col("finishes")).otherwise(
        F.col("finishes")
    )
    outcome = F.when(is_finished, "finished").otherwise("abandoned")
    streaks = entries.groupBy(
        "driver_id", outcome.alias("outcome"), streak_key.alias("others")
    ).agg(
        F.min("earlier").alias("begins_at"),
        F.count("*").alias("races"),
        F.min_by("race_id", "earlier").alias("first_race_id"),
        F.max_by("race_id", "earlier").alias("last_race_id"),
        F.min("race_date").alias("first_date"),
        F.max("race_date").alias("last_date"),
    )
    numbered_streaks = with_running_aggregates(
        streaks,
        ["driver_id"],
        ["begins_at"],
        {"earlier": count_before()},
        census=results,
    )
    return numbered_streaks.select(
        "driver_id",
        (F.col("earlier") + 1).cast("int").alias("streak_no"),
        "outcome",
        "races",
        "first_race_id",
        "last_race_id",
        "first_date",
        "last_date",
    )
