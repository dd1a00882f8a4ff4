"""Pit stop analytics: crew rankings, stop costs and undercut outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.running_order import RACE_LAP_KEY, TRACK_ORDER
from pitwall.entities import (
    elapsed_ms,
    deduplicate_entries,
    entry_lap_window,
    build_lap_timeline,
    adjacent_lap_value,
    filter_valid_laps,
    with_race_columns,
)
from pitwall.operators.joins import join_skewed
from pitwall.operators.ordered import (
    find_oversized_groups,
    medians,
    row_before,
    with_rank,
    with_running_aggregates,
)
from pitwall.operators.partitions import repartition_by_key
from pitwall.operators.rows import all_not_null, min_per_key
from pitwall.scratch import materialize
from pitwall.specs import ENTRY_KEY, LAP_KEY

# Stops at least this long occur during a race suspension and do not reflect crew performance.
HALTED_STOP_MS = 120_000


def rank_pit_crews(
    pit_stops: DataFrame, results: DataFrame, races: DataFrame
) -> DataFrame:
    """Rank teams per season by the median difference between their stops and each race's median."""
    duration = F.col("milliseconds")
    valid_stops = pit_stops.filter((duration > 0) & (duration < HALTED_STOP_MS))
    deduplicated_stops = min_per_key(valid_stops, LAP_KEY, "milliseconds")
    race_medians = medians(
        deduplicated_stops, ["race_id"], "milliseconds", "usual_ms", census=pit_stops
    )
    entry_teams = deduplicate_entries(results, "constructor_id").filter(
        all_not_null("constructor_id")
    )

    team_season_key = ["year", "constructor_id"]
    stop_deltas = join_skewed(
        deduplicated_stops.join(entry_teams, list(ENTRY_KEY)),
        with_race_columns(race_medians, races, "year"),
        ["race_id"],
    ).select(
        *team_season_key, duration, (duration - F.col("usual_ms")).alias("excess_ms")
    )
    stop_deltas = materialize(stop_deltas, "rated-stops")
    crew_stats = (
        stop_deltas.groupBy(*team_season_key)
        .agg(F.count("*").alias("stops"), F.min(duration).alias("best_ms"))
        .join(
            medians(
                stop_deltas,
                team_season_key,
                "milliseconds",
                "median_ms",
                census=stop_deltas,
            ),
            team_season_key,
        )
        .join(
            medians(
                stop_deltas,
                team_season_key,
                "excess_ms",
                "median_excess_ms",
                census=stop_deltas,
            ),
            team_season_key,
        )
    )
    return with_rank(crew_stats, ["year"], ["median_excess_ms"], "crew_rank")


def compute_stop_costs(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Compute the time and positions lost to each pit stop.

    Time lost compares the in lap and out lap with the entry's median racing lap.
    """
    lap_time = F.col("milliseconds")
    racing_lap_time = F.when(~F.col("is_pit_lap") & ~F.col("is_out_lap"), lap_time)
    pit_laps = (
        build_lap_timeline(lap_times, pit_stops, "position")
        .withColumns(
            {
                "out_lap_ms": adjacent_lap_value(lap_time, 1),
                "usual_ms": F.median(racing_lap_time).over(
                    Window.partitionBy(*ENTRY_KEY)
                ),
                "position_before": adjacent_lap_value("position", -1),
                "position_after": adjacent_lap_value("position", 1),
            }
        )
        .filter("is_pit_lap")
    )
    return pit_laps.select(
        *LAP_KEY,
        lap_time.alias("in_lap_ms"),
        "out_lap_ms",
        "usual_ms",
        (lap_time.cast("long") + F.col("out_lap_ms") - 2 * F.col("usual_ms")).alias(
            "lost_ms"
        ),
        F.try_subtract("position_after", "position_before").alias("places_lost"),
    )


def find_undercuts(
    pit_stops: DataFrame, lap_times: DataFrame, max_response_laps: int = 5
) -> DataFrame:
    """Find stops where the car ahead pitted soon after, with the gap before and after both stops.

    Merging by lap, accumulating times by car and ordering the field all happen within a race, so
    one shuffle by race is enough. Only races too large for one task are repartitioned at each step.
    """
    race_ids = lap_times.select("race_id").union(pit_stops.select("race_id"))
    is_oversized, row_count = find_oversized_groups(race_ids, F.col("race_id"))

    def partition_by_race(df: DataFrame) -> DataFrame:
        regular_race_rows = df if is_oversized is None else df.filter(~is_oversized)
        # Each task sorts its laps twice (by car and by track order), so halve the partition size.
        return repartition_by_key(regular_race_rows, ["race_id"], 2 * row_count)

    undercuts = _find_undercuts_in_timeline(
        build_lap_timeline(lap_times, pit_stops, place=partition_by_race),
        max_response_laps,
    )
    if is_oversized is None:
        return undercuts
    oversized_race_laps = (
        filter_valid_laps(lap_times)
        .filter(is_oversized)
        .select(*LAP_KEY, "milliseconds")
    )
    # These laps are counted before two shuffles; materialize them to avoid rescanning all races.
    oversized_race_laps = materialize(oversized_race_laps, "large-races")
    timeline = build_lap_timeline(oversized_race_laps, pit_stops.filter(is_oversized))
    return undercuts.unionByName(
        _find_undercuts_in_timeline(
            timeline, max_response_laps, census=oversized_race_laps
        )
    )


def _find_undercuts_in_timeline(
    timeline: DataFrame, max_response_laps: int, census: DataFrame | None = None
) -> DataFrame:
    """Find undercuts in a timeline, which must be partitioned by race unless ``census`` is given.

    Each undercut is evaluated on the lap before the stop. Window functions add the number of laps
    until the car's next stop and its upcoming elapsed times to that row, avoiding a self-join.
    """
    elapsed = F.col("elapsed_ms")
    laps_to_stop = F.col("laps_to_stop")
    # Stops beyond this window can be neither an undercut attempt nor a response to one.
    lookahead_window = entry_lap_window().rowsBetween(1, max_response_laps + 1)
    next_stop_lap = F.min(F.when(F.col("is_pit_lap"), F.col("lap"))).over(
        lookahead_window
    )
    # Element k is the elapsed time on the rival's out lap if the rival pits k laps later.
    # All elapsed times after a missing lap are null, so row offsets are safe to use as lap offsets.
    elapsed_after_response = F.array(
        *(
            F.lead(elapsed, k + 2).over(entry_lap_window())
            for k in range(1, max_response_laps + 1)
        )
    )
    laps = (
        timeline.withColumn("elapsed_ms", elapsed_ms())
        .withColumn("after_reply", elapsed_after_response)
        .withColumn("laps_to_stop", F.try_subtract(next_stop_lap, "lap"))
        .filter(elapsed.isNotNull())
        .select(
            *LAP_KEY,
            elapsed,
            laps_to_stop,
            F.when(laps_to_stop <= max_response_laps + 1, F.col("after_reply")).alias(
                "after_reply"
            ),
        )
    )
    running_aggs = {"rival": row_before(TRACK_ORDER, "laps_to_stop", "after_reply")}
    laps_with_rival = with_running_aggregates(
        laps, RACE_LAP_KEY, TRACK_ORDER, running_aggs, census, placed=census is None
    )

    response_laps = F.col("rival.laps_to_stop") - 1
    driver_times_after = F.col("after_reply")
    rival_times_after = F.col("rival.after_reply")
    gap_after = F.element_at(driver_times_after, response_laps) - F.element_at(
        rival_times_after, response_laps
    )
    return laps_with_rival.filter(
        (laps_to_stop == 1) & response_laps.between(1, max_response_laps)
    ).select(
        *ENTRY_KEY,
        (F.col("lap") + 1).alias("lap"),
        F.col("rival.driver_id").alias("rival_id"),
        (F.col("lap") + F.col("rival.laps_to_stop")).alias("rival_stop_lap"),
        (elapsed - F.col("rival.elapsed_ms")).alias("gap_before_ms"),
        gap_after.alias("gap_after_ms"),
        (gap_after < 0).alias("succeeded"),
    )
