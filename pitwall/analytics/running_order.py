"""Lap-by-lap running order: gaps, position changes and close battles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.entities import (
    elapsed_ms,
    aggregate_min_per_lap,
    adjacent_lap_value,
    timed_laps,
)
from pitwall.operators.ordered import (
    count_before,
    min_before,
    row_before,
    with_running_aggregates,
)
from pitwall.operators.runs import aggregate_consecutive_runs
from pitwall.specs import ENTRY_KEY, LAP_KEY

# Partition and sort keys for ranking cars in the order they completed each lap.
RACE_LAP_KEY = ("race_id", "lap")
TRACK_ORDER = ("elapsed_ms", "driver_id")


def compute_gaps(lap_times: DataFrame) -> DataFrame:
    """Compute elapsed time, running order and gaps to the leader and car ahead on each lap.

    The order uses cumulative lap times, so a driver is excluded from their first missing lap on.
    """
    elapsed = F.col("elapsed_ms")
    laps = timed_laps(lap_times).select(*LAP_KEY, elapsed_ms().alias("elapsed_ms"))
    running_aggs = {
        "cars_ahead": count_before(),
        "leader_ms": min_before(elapsed),
        "ahead": row_before(TRACK_ORDER),
    }
    ranked_laps = with_running_aggregates(
        laps.filter(elapsed.isNotNull()),
        RACE_LAP_KEY,
        TRACK_ORDER,
        running_aggs,
        census=lap_times,
    )
    return ranked_laps.select(
        *LAP_KEY,
        elapsed,
        (F.col("cars_ahead") + 1).cast("int").alias("running_order"),
        (elapsed - F.coalesce("leader_ms", elapsed)).alias("gap_to_leader_ms"),
        F.col("ahead.driver_id").alias("driver_ahead"),
        (elapsed - F.col("ahead.elapsed_ms")).alias("gap_ahead_ms"),
    )


def find_battles(
    lap_times: DataFrame, max_gap_ms: int = 1000, min_laps: int = 3
) -> DataFrame:
    """Find runs of consecutive laps in which a driver stayed close behind the same car."""
    close_laps = compute_gaps(lap_times).filter(F.col("gap_ahead_ms") <= max_gap_ms)
    runs = aggregate_consecutive_runs(
        close_laps,
        [*ENTRY_KEY, "driver_ahead"],
        "lap",
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").cast("int").alias("laps"),
        F.min("gap_ahead_ms").alias("closest_gap_ms"),
    )
    return runs.filter(F.col("laps") >= min_laps).select(
        *ENTRY_KEY, "first_lap", "last_lap", "driver_ahead", "laps", "closest_gap_ms"
    )


def compute_position_changes(lap_times: DataFrame) -> DataFrame:
    """Count laps led and places gained and lost per entry, ignoring changes across missing laps."""
    position = F.col("position")
    laps = aggregate_min_per_lap(lap_times, "position")
    changes = laps.withColumn(
        "gain", adjacent_lap_value(position, -1).cast("long") - position
    )
    return changes.groupBy(*ENTRY_KEY).agg(
        F.count("*").alias("laps"),
        F.count_if(position == 1).alias("laps_led"),
        F.min(position).alias("best_position"),
        F.max(position).alias("worst_position"),
        F.sum(F.greatest(F.col("gain"), F.lit(0))).alias("places_gained"),
        F.sum(F.greatest(-F.col("gain"), F.lit(0))).alias("places_lost"),
    )
