"""Pace metrics per race entry, per stint and for the whole field. Medians are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.entities import build_lap_timeline, timed_laps
from pitwall.functions.expressions import median_of_sorted, collect_sorted
from pitwall.operators.joins import join_skewed
from pitwall.operators.ordered import medians
from pitwall.operators.runs import aggregate_consecutive_runs
from pitwall.scratch import materialize
from pitwall.specs import ENTRY_KEY

# Percentages of the median lap time: upper bound for a clean lap, lower bound for a slow period.
CLEAN_LAP_PERCENT = 107
SLOW_LAP_PERCENT = 120

_NEGLIGIBLE_SLOPE = 1e-6


def collect_lap_times_by_entry(lap_times: DataFrame) -> DataFrame:
    """Return each entry's sorted lap ``times``, their ``median_ms`` and the ``race_median_ms``.

    The laps are read twice, so they are materialized in compact form as one array per entry.
    """
    entry_laps = timed_laps(lap_times).groupBy(*ENTRY_KEY)
    entry_laps = materialize(
        entry_laps.agg(collect_sorted("milliseconds").alias("times")), "times"
    )
    laps = entry_laps.select("race_id", F.explode("times").alias("milliseconds"))
    race_medians = medians(
        laps, ["race_id"], "milliseconds", "race_median_ms", census=laps
    )
    entry_laps = entry_laps.withColumn("median_ms", median_of_sorted(F.col("times")))
    return join_skewed(entry_laps, race_medians, ["race_id"])


def get_laps_with_medians(lap_times: DataFrame) -> DataFrame:
    """Return each timed lap's ``milliseconds`` with its entry median and race median."""
    return (
        collect_lap_times_by_entry(lap_times)
        .withColumn("milliseconds", F.explode("times"))
        .drop("times")
    )


def compute_entry_pace(lap_times: DataFrame) -> DataFrame:
    """Compute each entry's best and median lap, clean-lap stddev and pace relative to the field."""
    lap_time = F.col("milliseconds")
    median = F.col("median_ms")
    is_clean = 100 * lap_time.cast("long") <= CLEAN_LAP_PERCENT * median
    return (
        get_laps_with_medians(lap_times)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.count("*").alias("laps"),
            F.min(lap_time).alias("best_ms"),
            F.min(median).alias("median_ms"),
            F.count_if(is_clean).alias("clean_laps"),
            F.stddev_samp(F.when(is_clean, lap_time)).alias("clean_stddev_ms"),
            (F.min(median) / F.min("race_median_ms")).alias("pace_ratio"),
        )
    )


def summarize_stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Return each stint's lap range, mean lap time and lap time slope.

    The mean and slope exclude the opening lap of the race, pit laps and out laps.
    """
    lap_time = F.col("milliseconds")
    lap = F.col("lap")
    steady_lap_time = F.when(
        (lap != 1) & ~F.col("is_pit_lap") & ~F.col("is_out_lap"), lap_time
    )
    slope = F.regr_slope(steady_lap_time, lap)
    return (
        build_lap_timeline(lap_times, pit_stops)
        .filter(lap_time.isNotNull())
        .groupBy(*ENTRY_KEY, "stint")
        .agg(
            F.min(lap).alias("first_lap"),
            F.max(lap).alias("last_lap"),
            F.count("*").alias("laps"),
            F.count(steady_lap_time).alias("steady_laps"),
            F.avg(steady_lap_time).alias("mean_ms"),
            F.when(F.abs(slope) <= _NEGLIGIBLE_SLOPE, 0.0)
            .otherwise(slope)
            .alias("slope_ms_per_lap"),
        )
    )


def find_slow_periods(lap_times: DataFrame) -> DataFrame:
    """Find runs of consecutive laps where the field's median exceeds 120% of the race median."""
    laps = materialize(timed_laps(lap_times).drop("driver_id"), "laps")
    lap_medians = medians(
        laps, ["race_id", "lap"], "milliseconds", "field_ms", census=lap_times
    )
    race_medians = medians(
        laps, ["race_id"], "milliseconds", "usual_ms", census=lap_times
    )
    lap_median = F.col("field_ms")
    race_median = F.col("usual_ms")
    is_slow = 100 * lap_median > SLOW_LAP_PERCENT * race_median
    slow_laps = lap_medians.join(race_medians, "race_id").filter(is_slow)
    return aggregate_consecutive_runs(
        slow_laps,
        ["race_id"],
        "lap",
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.count("*").cast("int").alias("laps"),
        F.max(lap_median / race_median).alias("peak_ratio"),
    )
