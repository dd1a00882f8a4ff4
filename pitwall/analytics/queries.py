"""Analytical reports exposed as queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics import (
    careers,
    effects,
    elo,
    fact_summaries,
    lap_records,
    lap_volume,
    pace,
    pagerank,
    pit_lane,
    running_order,
    standings,
    starts,
    teammates,
)
from pitwall.scratch import create_scratch_folder
from pitwall.sources.lake import Lake, read_tables


def driver_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starts, wins, poles, podiums and retirements per driver and season."""
    return fact_summaries.summarize_driver_seasons(Lake(spark, data_dir))


def constructor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams in each season by lowest retirement rate."""
    return fact_summaries.rank_team_reliability(Lake(spark, data_dir))


def pole_conversion_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pole-to-win conversion rate per circuit."""
    return fact_summaries.compute_pole_conversion(Lake(spark, data_dir))


def circuit_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each circuit's fastest-lap speed trend across seasons, excluding missing speeds."""
    return fact_summaries.compute_speed_trend(Lake(spark, data_dir))


def fact_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of outcome totals by season, circuit and team for dashboards."""
    return fact_summaries.build_outcome_cube(Lake(spark, data_dir))


def driver_standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's points, wins and standing after every round of a season."""
    return standings.compute_driver_standings(
        *read_tables(spark, data_dir, "results", "races")
    )


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final team standings for each season."""
    tables = read_tables(spark, data_dir, "results", "races", "constructors")
    return standings.compute_team_standings(*tables)


def driver_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the career of each registered driver, including those who never raced."""
    return careers.summarize_careers(
        *read_tables(spark, data_dir, "drivers", "results", "races")
    )


def finish_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each driver's streaks of consecutive finishes and retirements."""
    return careers.compute_streaks(*read_tables(spark, data_dir, "results", "races"))


def qualifying_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's best qualifying time and gap to the fastest qualifier per race."""
    return starts.compute_qualifying_gaps(*read_tables(spark, data_dir, "qualifying"))


def grid_to_finish_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical probability of each finishing position or retirement per grid slot."""
    return starts.compute_grid_outcomes(*read_tables(spark, data_dir, "results"))


def abandonment_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a car is still running, by circuit and lap count."""
    return starts.estimate_survival_curves(
        *read_tables(spark, data_dir, "results", "races")
    )


def race_gaps_by_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed time, running order and gaps to the leader and car ahead on each lap."""
    return running_order.compute_gaps(*read_tables(spark, data_dir, "lap_times"))


def laps_led_and_places_gained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count laps led and places gained and lost per driver and race."""
    return running_order.compute_position_changes(
        *read_tables(spark, data_dir, "lap_times")
    )


def close_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more laps that a driver spent within a second of the same car ahead."""
    return running_order.find_battles(*read_tables(spark, data_dir, "lap_times"))


def race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical pace and consistency per driver and race, excluding stops and incidents."""
    return pace.compute_entry_pace(*read_tables(spark, data_dir, "lap_times"))


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pace and degradation for each stint between pit stops."""
    return pace.summarize_stints(
        *read_tables(spark, data_dir, "lap_times", "pit_stops")
    )


def slow_race_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find race periods in which the whole field was slowed or stopped."""
    return pace.find_slow_periods(*read_tables(spark, data_dir, "lap_times"))


def pit_crew_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams in each season by pit stop time relative to other stops in the same race."""
    return pit_lane.rank_pit_crews(
        *read_tables(spark, data_dir, "pit_stops", "results", "races")
    )


def pit_stop_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time and places lost to each pit stop."""
    return pit_lane.compute_stop_costs(
        *read_tables(spark, data_dir, "pit_stops", "lap_times")
    )


def undercut_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pit stops made shortly before the car ahead pitted, and whether they won the place."""
    return pit_lane.find_undercuts(
        *read_tables(spark, data_dir, "pit_stops", "lap_times")
    )


def circuit_fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest drivers of all time at each circuit, with their best laps."""
    return lap_records.rank_fastest_drivers(
        *read_tables(spark, data_dir, "lap_times", "races")
    )


def lap_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circuit's lap record history and how long each record stood."""
    return lap_records.compute_record_history(
        *read_tables(spark, data_dir, "lap_times", "races")
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare qualifying and race results for every pair of teammates."""
    return teammates.compute_head_to_head(
        *read_tables(spark, data_dir, "results", "qualifying")
    )


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teammate graph's connected components, within which drivers are comparable."""
    return teammates.find_teammate_components(*read_tables(spark, data_dir, "results"))


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances in the teammate graph from the driver with the most starts."""
    return teammates.compute_degrees_of_separation(
        *read_tables(spark, data_dir, "results")
    )


def driver_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers across all seasons by PageRank over teammate head-to-head results."""
    return pagerank.compute_duel_pagerank(*read_tables(spark, data_dir, "results"))


def driver_elo_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings from teammate head-to-head results, carried across seasons."""
    return elo.compute_season_ratings(*read_tables(spark, data_dir, "results", "races"))


def driver_and_car_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver and team effects on race pace."""
    return effects.estimate_pace_effects(
        *read_tables(spark, data_dir, "lap_times", "results")
    )


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lap time quantiles per circuit and season."""
    return lap_volume.estimate_lap_time_quantiles(
        *read_tables(spark, data_dir, "lap_times", "races")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the races and drivers that dominate lap volume, to help choose partition keys."""
    return lap_volume.find_hot_keys(*read_tables(spark, data_dir, "lap_times"))


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drivers with recorded laps per circuit and season from stored sketches."""
    sketches = lap_volume.build_driver_sketches(
        *read_tables(spark, data_dir, "lap_times", "races")
    )
    stored_sketches = Lake(spark, create_scratch_folder(spark, "summaries")).replace(
        "driver_sketches", sketches
    )
    return lap_volume.estimate_distinct_drivers(stored_sketches)
