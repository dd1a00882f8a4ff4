"""Scoring laps against what is normal, to tell timing faults from things that happened on track.

A lap is expected to take the car's usual time, stretched by how slow the field was on that lap,
plus the length of a stop just made. How far real laps stray from that is learned per circuit and
kind of lap from the quartiles, which the anomalies themselves cannot distort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.entities import build_lap_timeline, adjacent_lap_value, with_race_columns
from pitwall.functions.expressions import clip
from pitwall.operators.joins import join_skewed
from pitwall.operators.ordered import with_median
from pitwall.operators.rows import union_all
from pitwall.quality.consistency import find_lap_time_mismatches
from pitwall.scratch import materialize
from pitwall.specs import ENTRY_KEY, LAP_KEY

# A lap is anomalous from this many robust standard deviations on.
ANOMALY_THRESHOLD = 6.0

_FIELD_SLOWDOWN_RATIO = 1.15
_MIN_FIELD_CARS = 3
_IQR_IN_SIGMAS = 1.349
# Deviations are measured in thousandths of the usual lap.
_QUANTIZATION_STEPS = 1_000
_MIN_SPREAD_STEPS = 5.0


def score_laps(
    lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame
) -> DataFrame:
    """Each timed lap with its ``expected_ms``, an ``anomaly_score`` of 0 or more, and a ``cause``.

    An anomalous lap is a ``timing_fault`` if it is too quick to be true or if its own time text
    contradicts it, and otherwise an ``incident``. Other laps are explained as ``pit_stop``,
    ``start`` or ``slowed_field``, or are ``normal``.
    """
    laps = with_race_columns(
        _with_field_ratio(lap_times, pit_stops), races, "circuit_id", required=False
    )
    laps = _with_baseline(materialize(laps, "laps"))
    # A struct is never null, so races of unknown circuit form a profile of their own.
    laps = laps.withColumn("profile", F.struct("circuit_id", "kind"))
    # Once stored, the profiles are known to be small, so no lap is shuffled to meet them.
    scored = join_skewed(
        laps, materialize(_fit_profiles(laps), "profiles"), ["profile"]
    )

    sigmas = (F.col("deviation") - F.col("centre")) / F.col("spread")
    cause = (
        F.when(F.abs(sigmas) < ANOMALY_THRESHOLD, F.col("explanation"))
        .when((sigmas < 0) | F.col("is_contradicted"), "timing_fault")
        .otherwise("incident")
    )
    expected = (
        F.col("baseline_ms") + F.col("centre") * F.col("usual_ms") / _QUANTIZATION_STEPS
    )
    return scored.select(
        *LAP_KEY,
        "milliseconds",
        expected.alias("expected_ms"),
        F.abs(sigmas).alias("anomaly_score"),
        cause.alias("cause"),
    )


def _with_field_ratio(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Each timed lap with its car's ``usual_ms`` and the ``field_ratio`` of the cars on track."""
    time = F.col("milliseconds")
    mismatches = find_lap_time_mismatches(lap_times).filter(
        F.col("issue") == "mismatch"
    )
    contradicted = mismatches.select(*LAP_KEY, time, time.alias("contradicted_ms"))
    # As further copies of their laps, these are merged into them without a join.
    marked = union_all([lap_times, materialize(contradicted, "contradicted")])
    laps = (
        build_lap_timeline(marked, pit_stops, "contradicted_ms")
        .select(
            *LAP_KEY,
            time,
            "is_pit_lap",
            "is_out_lap",
            time.eqNullSafe(F.col("contradicted_ms")).alias("is_contradicted"),
            F.median(time).over(Window.partitionBy(*ENTRY_KEY)).alias("usual_ms"),
            adjacent_lap_value("stop_ms", -1).alias("stopped_ms"),
        )
        .filter(time.isNotNull())
    )
    ratio = F.when(~_is_pit_or_out_lap(), time / F.col("usual_ms"))
    # With too few cars on a lap, one car's trouble would pass for the field's.
    return with_median(
        laps,
        ["race_id", "lap"],
        ratio,
        "field_ratio",
        _MIN_FIELD_CARS,
        census=lap_times,
    ).fillna({"field_ratio": 1.0})


def _with_baseline(laps: DataFrame) -> DataFrame:
    """Each lap's ``kind``, its ``baseline_ms`` and its ``deviation`` from that."""
    time = F.col("milliseconds")
    usual = F.col("usual_ms")
    is_slowed = F.col("field_ratio") > _FIELD_SLOWDOWN_RATIO
    explanation = (
        F.when(_is_pit_or_out_lap(), "pit_stop")
        .when(F.col("lap") == 1, "start")
        .when(is_slowed, "slowed_field")
        .otherwise("normal")
    )
    baseline = usual * F.col("field_ratio") + F.zeroifnull("stopped_ms")
    return laps.withColumns(
        {
            "explanation": explanation,
            "kind": _classify_lap(explanation),
            "baseline_ms": baseline,
            "deviation": (time - baseline) / usual * _QUANTIZATION_STEPS,
        }
    )


def _is_pit_or_out_lap() -> Column:
    return F.col("is_pit_lap") | F.col("is_out_lap")


def _classify_lap(explanation: Column) -> Column:
    return (
        F.when(F.col("is_out_lap") & F.isnull("stopped_ms"), "out_lap_of_untimed_stop")
        .when(F.col("is_out_lap"), "out_lap")
        .otherwise(explanation)
    )


def _fit_profiles(laps: DataFrame) -> DataFrame:
    """The ``centre`` and ``spread`` of each profile's deviations, from a bounded histogram."""
    step = F.rint(
        clip(F.col("deviation"), -_QUANTIZATION_STEPS, _QUANTIZATION_STEPS)
    ).cast("int")
    quartiles = F.percentile("step", [0.25, 0.5, 0.75], F.col("count"))
    lower, middle, upper = (F.col("quartiles")[index] for index in range(3))
    spread = F.greatest((upper - lower) / _IQR_IN_SIGMAS, F.lit(_MIN_SPREAD_STEPS))
    return (
        laps.groupBy("profile", step.alias("step"))
        .count()
        .groupBy("profile")
        .agg(quartiles.alias("quartiles"))
        .select("profile", middle.alias("centre"), spread.alias("spread"))
    )
