"""Summaries of the results fact table by season, team and circuit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.text import positive_decimal
from pitwall.operators.joins import join_skewed
from pitwall.operators.ordered import with_rank
from pitwall.operators.rows import all_not_null
from pitwall.sources.lake import Tables
from pitwall.specs import ENTRY_KEY


def build_weighted_fact(tables: Tables) -> DataFrame:
    """Return the results included in the fact table, weighted by their fact row counts.

    ``fact_rows`` is the number of fact rows a row represents, and ``pole_rows`` counts those with
    qualifying position 1. Duplicate keys are pre-aggregated into counts to avoid join fan-out.
    """

    def count_by_key(table_name: str, *columns: Column | str) -> DataFrame:
        return (
            tables[table_name]
            .groupBy(*columns)
            .agg(F.count("*").alias(f"{table_name}_rows"))
        )

    race_counts = count_by_key("races", "race_id", "year", "circuit_id")
    race_circuit_counts = join_skewed(
        race_counts, count_by_key("circuits", "circuit_id"), ["circuit_id"]
    )
    team_counts = count_by_key(
        "constructors", "constructor_id", F.col("name").alias("constructor_name")
    )
    qualifying_counts = (
        tables["qualifying"]
        .groupBy(*ENTRY_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("position") == 1).alias("poles"),
        )
    )
    joined = join_skewed(tables["results"], race_circuit_counts, ["race_id"])
    joined = join_skewed(joined, count_by_key("drivers", "driver_id"), ["driver_id"])
    joined = join_skewed(joined, team_counts, ["constructor_id"])
    joined = join_skewed(joined, qualifying_counts, ENTRY_KEY)
    dimension_fanout = F.expr(
        "races_rows * circuits_rows * drivers_rows * constructors_rows"
    )
    return joined.select(
        *ENTRY_KEY,
        "year",
        "circuit_id",
        "constructor_name",
        "position",
        "fastest_lap_speed",
        (dimension_fanout * F.col("attempts")).alias("fact_rows"),
        (dimension_fanout * F.col("poles")).alias("pole_rows"),
    )


def _aggregate_entry_outcomes(tables: Tables, *group_cols: str) -> DataFrame:
    """Return one row per group and entry, with each outcome flag set if any fact row matches."""
    position = F.col("position")
    on_pole = F.col("pole_rows") > 0
    return (
        build_weighted_fact(tables)
        .filter(all_not_null(*group_cols))
        .groupBy(*group_cols, *ENTRY_KEY)
        .agg(
            F.bool_or(position == 1).alias("won"),
            F.bool_or(on_pole).alias("on_pole"),
            F.bool_or(on_pole & (position == 1)).alias("won_from_pole"),
            F.bool_or(position.between(1, 3)).alias("on_podium"),
            F.bool_or(position.isNull()).alias("abandoned"),
            F.min(position).alias("position"),
        )
    )


def summarize_driver_seasons(tables: Tables) -> DataFrame:
    """Count starts, wins, poles, podiums and abandonments per driver and season, once per race."""
    return (
        _aggregate_entry_outcomes(tables, "year")
        .groupBy("year", "driver_id")
        .agg(
            F.count("*").alias("starts"),
            F.count_if("won").alias("wins"),
            F.count_if("on_pole").alias("poles"),
            F.count_if("won_from_pole").alias("pole_wins"),
            F.count_if("on_podium").alias("podiums"),
            F.count_if("abandoned").alias("abandonments"),
            F.min("position").alias("best_position"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("starts"))
    )


def rank_team_reliability(tables: Tables) -> DataFrame:
    """Rank team names per season by lowest abandonment rate, breaking ties by most starts."""
    season_stats = (
        _aggregate_entry_outcomes(tables, "year", "constructor_name")
        .groupBy("year", "constructor_name")
        .agg(
            F.count("*").alias("starts"), F.count_if("abandoned").alias("abandonments")
        )
        .withColumn("abandon_rate", F.col("abandonments") / F.col("starts"))
    )
    return with_rank(
        season_stats, ["year"], ["abandon_rate", -F.col("starts")], "reliability_rank"
    )


def compute_pole_conversion(tables: Tables) -> DataFrame:
    """Compute each circuit's pole-to-win conversion rate and share of wins from pole."""
    return (
        _aggregate_entry_outcomes(tables, "circuit_id")
        .groupBy("circuit_id")
        .agg(
            F.count_distinct("race_id").alias("races"),
            F.count_if("on_pole").alias("poles"),
            F.count_if("won").alias("wins"),
            F.count_if("won_from_pole").alias("pole_wins"),
        )
        .withColumn("conversion_rate", F.try_divide("pole_wins", "poles"))
        .withColumn("wins_from_pole_share", F.try_divide("pole_wins", "wins"))
    )


def compute_speed_trend(tables: Tables) -> DataFrame:
    """Compute the mean and maximum fastest-lap speed per circuit and season.

    ``speed_ratio`` compares the mean with the circuit's previous season that has speed data.
    """
    season_stats = (
        build_weighted_fact(tables)
        .withColumn("speed", positive_decimal(F.col("fastest_lap_speed")))
        .filter(all_not_null("year", "speed"))
        .groupBy("circuit_id", "year", *ENTRY_KEY)
        .agg(F.max("speed").alias("speed"))
        .groupBy("circuit_id", "year")
        .agg(
            F.count("*").alias("timed_entries"),
            F.avg("speed").alias("mean_speed"),
            F.max("speed").alias("top_speed"),
        )
    )
    circuit_window = Window.partitionBy("circuit_id").orderBy("year")
    return season_stats.withColumns(
        {
            "previous_year": F.lag("year").over(circuit_window),
            "speed_ratio": F.col("mean_speed")
            / F.lag("mean_speed").over(circuit_window),
        }
    )


def build_outcome_cube(tables: Tables) -> DataFrame:
    """Aggregate the fact table's outcome flags over every combination of season, circuit and team.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (year = 4, circuit = 2, team = 1),
    which distinguishes subtotals from null dimension values.
    """
    dimensions = ["year", "circuit_id", "constructor_name"]
    position = F.col("position")
    fact_rows = F.col("fact_rows")
    measures = {
        "fact_rows": fact_rows,
        "wins": F.when(position == 1, fact_rows).otherwise(0),
        "pole_wins": F.when(position == 1, F.col("pole_rows")).otherwise(0),
        "abandonments": F.when(position.isNull(), fact_rows).otherwise(0),
        "finishes": F.when(position.isNotNull(), fact_rows).otherwise(0),
    }
    # The cube expands its input eightfold, so pre-aggregate to one row per cell and driver.
    driver_totals = (
        build_weighted_fact(tables)
        .groupBy(*dimensions, "driver_id")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    cube = driver_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        *(F.sum(name).alias(name) for name in measures),
        F.count_distinct("driver_id").alias("distinct_drivers"),
    )
    return cube.select("rollup_level", *dimensions, *measures, "distinct_drivers")
