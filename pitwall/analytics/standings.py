"""Championship standings over all races in a year, ranked by points and then by wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.entities import with_race_columns
from pitwall.operators.joins import join_skewed
from pitwall.operators.ordered import with_rank
from pitwall.operators.rows import all_not_null, min_per_key
from pitwall.specs import ENTRY_KEY


def _get_scored_entries(results: DataFrame) -> DataFrame:
    """Deduplicate entries, taking the maximum finite points and minimum position and team ID."""
    finite_points = F.when(
        F.abs("points") < float("inf"), F.col("points").cast("double")
    )
    return (
        results.filter(all_not_null(*ENTRY_KEY))
        .groupBy(*ENTRY_KEY)
        .agg(
            F.coalesce(F.max(finite_points), F.lit(0.0)).alias("points"),
            F.min("position").alias("position"),
            F.min("constructor_id").alias("constructor_id"),
        )
    )


def _with_standing(totals: DataFrame, *partition_cols: str) -> DataFrame:
    return with_rank(
        totals, partition_cols, [-F.col("total_points"), -F.col("wins")], "standing"
    )


def compute_driver_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Compute standings after each round, listing every driver who has started that season."""
    entries = with_race_columns(_get_scored_entries(results), races, "year", "round")
    per_round = entries.groupBy("year", "driver_id", "round").agg(
        F.sum("points").alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    season_window = Window.partitionBy("year", "driver_id").orderBy("round")
    totals = per_round.select(
        "year",
        "driver_id",
        F.col("round").alias("valid_from"),
        F.lead("round").over(season_window).alias("valid_until"),
        F.sum("points").over(season_window).alias("total_points"),
        F.sum("wins").over(season_window).alias("wins"),
    )
    # Forward-fill each running total across the season's rounds until the driver's next start.
    calendars = per_round.groupBy("year").agg(F.collect_set("round").alias("calendar"))
    covered_rounds = F.filter(
        "calendar",
        lambda round_number: (round_number >= F.col("valid_from"))
        & (F.isnull("valid_until") | (round_number < F.col("valid_until"))),
    )
    filled_totals = join_skewed(totals, calendars, ["year"]).select(
        "year",
        F.explode(covered_rounds).alias("round"),
        "driver_id",
        "total_points",
        "wins",
    )
    return _with_standing(filled_totals, "year", "round")


def compute_team_standings(
    results: DataFrame, races: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Compute the final team standings for each season."""
    entries = _get_scored_entries(results).filter(all_not_null("constructor_id"))
    totals = (
        with_race_columns(entries, races, "year")
        .groupBy("year", "constructor_id")
        .agg(
            F.sum("points").alias("total_points"),
            F.count_if(F.col("position") == 1).alias("wins"),
            F.count_if(F.col("position").between(1, 3)).alias("podiums"),
            F.count_distinct("driver_id").alias("drivers_used"),
        )
    )
    constructor_names = min_per_key(constructors, ["constructor_id"], "name")
    totals_with_names = totals.join(constructor_names, "constructor_id", "left")
    team_totals = totals_with_names.select(
        "year",
        "constructor_id",
        F.col("name").alias("constructor_name"),
        "total_points",
        "wins",
        "podiums",
        "drivers_used",
    )
    return _with_standing(team_totals, "year")
