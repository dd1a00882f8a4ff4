"""Warehouse fact tables: one at race result grain and one at lap grain.

The results fact uses only inner joins: a null or unmatched join key drops a result, and a duplicate
key fans it out. The driver and circuit joins add no columns, but a semi join would not preserve
that fan-out. No broadcast is forced, since all tables except ``circuits`` grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.entities import deduplicate_entries, build_lap_timeline, with_race_columns
from pitwall.functions import outcomes
from pitwall.functions.text import parse_double_strict, replace_null_marker_with_zero
from pitwall.operators.joins import join_lookup
from pitwall.operators.rows import empty_table
from pitwall.sources.lake import Tables
from pitwall.specs import ENTRY_KEY, LAP_KEY, SPECS

RESULTS_FACT = "fact_races_results"
LAP_FACT = "fact_laps"
FACT_SOURCES = ("results", "races", "drivers", "constructors", "circuits", "qualifying")

# Columns passed through unchanged to the results fact, in warehouse column order.
FACT_ATTRIBUTES = (
    "result_id",
    "circuit_id",
    "race_id",
    "year",
    "driver_id",
    "constructor_name",
    "position",
    "q_position",
    "laps",
)


def join_circuits(races_df: DataFrame, circuits_df: DataFrame) -> DataFrame:
    """Return each race once per matching circuit row."""
    return races_df.join(circuits_df.select("circuit_id"), "circuit_id")


def join_races(df: DataFrame, races_df: DataFrame) -> DataFrame:
    """Add the race's ``year`` and ``circuit_id``."""
    return join_lookup(
        df, races_df.select("race_id", "year", "circuit_id"), ["race_id"]
    )


def join_drivers(results_df: DataFrame, drivers_df: DataFrame) -> DataFrame:
    """Return each result once per matching driver row."""
    return results_df.join(drivers_df.select("driver_id"), "driver_id")


def join_constructors(results_df: DataFrame, constructors_df: DataFrame) -> DataFrame:
    """Add the team's name as ``constructor_name``."""
    names_df = constructors_df.select(
        "constructor_id", F.col("name").alias("constructor_name")
    )
    return results_df.join(names_df, "constructor_id")


def join_qualifying(results_df: DataFrame, qualifying_df: DataFrame) -> DataFrame:
    """Add the qualifying position as ``q_position``."""
    positions_df = qualifying_df.select(
        *ENTRY_KEY, F.col("position").alias("q_position")
    )
    return results_df.join(positions_df, list(ENTRY_KEY))


def join_dimensions(results_df: DataFrame, tables: Tables) -> DataFrame:
    """Inner-join results to the race, circuit, driver and constructor dimensions."""
    df = join_races(results_df, join_circuits(tables["races"], tables["circuits"]))
    return join_constructors(
        join_drivers(df, tables["drivers"]), tables["constructors"]
    )


def join_fact_sources(tables: Tables) -> DataFrame:
    """Inner-join results to their dimensions and qualifying rows."""
    return join_qualifying(
        join_dimensions(tables["results"], tables), tables["qualifying"]
    )


def fastest_lap_speed() -> Column:
    """Parse the speed in km/h. The null marker becomes 0, so exclude zeros from averages."""
    speed_text = replace_null_marker_with_zero(F.col("fastest_lap_speed"))
    return parse_double_strict(speed_text, "fastest_lap_speed").alias(
        "fastest_lap_speed"
    )


def to_fact_rows(joined_df: DataFrame) -> DataFrame:
    """Project the joined results onto the fact table's 14 columns."""
    position = F.col("position")
    return joined_df.select(
        *FACT_ATTRIBUTES,
        fastest_lap_speed(),
        outcomes.has_made_pole_and_won(position, F.col("q_position")).alias(
            "has_made_pole_and_won"
        ),
        outcomes.has_won(position).alias("has_won"),
        outcomes.has_abandoned(position).alias("has_abandoned"),
        outcomes.has_finished(position).alias("has_finished"),
    )


def build_results_fact(tables: Tables) -> DataFrame:
    """Build the race results fact table."""
    return to_fact_rows(join_fact_sources(tables))


def empty_results_fact(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the results fact schema."""
    return build_results_fact(
        {name: empty_table(spark, SPECS[name].schema) for name in FACT_SOURCES}
    )


def build_lap_fact(tables: Tables) -> DataFrame:
    """Enrich timed laps with season, circuit, team and stint. Lookups never drop or add laps."""
    laps_df = build_lap_timeline(tables["lap_times"], tables["pit_stops"], "position")
    laps_df = laps_df.filter(F.col("milliseconds").isNotNull())
    laps_df = laps_df.join(
        deduplicate_entries(tables["results"], "constructor_id"),
        list(ENTRY_KEY),
        "left",
    )
    return with_race_columns(
        laps_df, tables["races"], "year", "circuit_id", required=False
    ).select(
        *LAP_KEY,
        "year",
        "circuit_id",
        "constructor_id",
        "position",
        "milliseconds",
        "is_pit_lap",
        "stint",
        "laps_since_stop",
    )
