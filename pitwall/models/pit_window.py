"""Predict the probability that a car pits on the upcoming lap.

Teams divide a race into stints of similar length, so the model is a lookup table of stop rates by
stint, race progress and progress at the last stop. At prediction time, each rate is adjusted by
the ratio of observed to expected stops across the field on recent laps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.entities import build_lap_timeline, filter_valid_laps, with_race_columns
from pitwall.functions.expressions import clip
from pitwall.models.holdout import is_held_out_season
from pitwall.operators.joins import join_skewed
from pitwall.scratch import materialize
from pitwall.specs import LAP_KEY

_COARSE_FEATURES = ("stint_no", "progress")
_FINE_FEATURES = (*_COARSE_FEATURES, "last_stop_progress")

_PROGRESS_STEPS = 25
_LAST_STINT_NO = 4
_DEFAULT_DISTANCE = 50
# Pseudo-count, in laps, used to smooth each rate towards the next coarser rate.
_PRIOR_LAPS = 30
# Pseudo-count added to both observed and expected stops to smooth the in-race correction.
_PRIOR_STOPS = 2.0
# Weight given to the overall rate, as a safeguard for races unlike the training data.
_PRIOR_MIX_WEIGHT = 0.05


@dataclass(frozen=True)
class PitWindowModel:
    """Stop rates by feature combination, and the modal race distances used to measure progress."""

    distances: DataFrame
    usual_distance: int
    detailed: DataFrame
    broad: DataFrame
    overall_rate: float

    @classmethod
    def fit(cls, laps: DataFrame) -> PitWindowModel:
        """Fit on the timed laps of a timeline covering complete races, with ``circuit_id``."""
        races = laps.groupBy("race_id", "circuit_id").agg(
            F.max("lap").alias("distance")
        )
        races = materialize(races.filter(F.col("distance") > 0), "distances")
        modal_distance = F.mode("distance", deterministic=True).alias("distance")
        distances = races.groupBy("circuit_id").agg(modal_distance)
        fallback_distance = races.agg(modal_distance).first()[0] or _DEFAULT_DISTANCE

        stop_counts = (
            _build_features(laps, distances, fallback_distance)
            .groupBy(*_FINE_FEATURES)
            .agg(F.count_if("is_pit_lap").alias("stops"), F.count("*").alias("laps"))
        )
        stop_counts = materialize(stop_counts, "stop-rates")
        total_stops, total_laps = stop_counts.agg(F.sum("stops"), F.sum("laps")).first()
        overall_rate = ((total_stops or 0) + 1) / (
            (total_laps or 0) + _DEFAULT_DISTANCE
        )
        coarse_rates = stop_counts.groupBy(*_COARSE_FEATURES).agg(
            _smooth_rate(F.sum("stops"), F.sum("laps"), F.lit(overall_rate)).alias(
                "broad_rate"
            )
        )
        rate = _smooth_rate(F.col("stops"), F.col("laps"), F.col("broad_rate"))
        fine_rates = stop_counts.join(coarse_rates, list(_COARSE_FEATURES)).select(
            *_FINE_FEATURES, rate.alias("detailed_rate")
        )
        return cls(distances, fallback_distance, fine_rates, coarse_rates, overall_rate)

    def predict(self, laps: DataFrame) -> DataFrame:
        """Add each lap's ``stop_probability``, which depends only on earlier laps of its race."""
        rate = F.coalesce("detailed_rate", "broad_rate", F.lit(self.overall_rate))
        # Safe to broadcast: the capped features limit both tables to a few thousand rows.
        laps_with_rates = (
            _build_features(laps, self.distances, self.usual_distance)
            .join(F.broadcast(self.detailed), list(_FINE_FEATURES), "left")
            .join(F.broadcast(self.broad), list(_COARSE_FEATURES), "left")
            .withColumn(
                "rate",
                (1 - _PRIOR_MIX_WEIGHT) * rate + _PRIOR_MIX_WEIGHT * self.overall_rate,
            )
        )
        group_cols = ["race_id", "stint_no"]
        recent_window = (
            Window.partitionBy(*group_cols)
            .orderBy(F.col("lap").cast("long"))
            .rangeBetween(-2, -1)
        )
        observed, expected = (
            F.sum(name).over(recent_window) + _PRIOR_STOPS
            for name in ("seen", "expected")
        )
        corrections = (
            laps_with_rates.groupBy(*group_cols, "lap")
            .agg(
                F.count_if("is_pit_lap").alias("seen"), F.sum("rate").alias("expected")
            )
            .select(
                *group_cols,
                "lap",
                F.coalesce(observed / expected, F.lit(1.0)).alias("correction"),
            )
        )
        odds = F.col("rate") / (1 - F.col("rate")) * F.col("correction")
        return join_skewed(laps_with_rates, corrections, [*group_cols, "lap"]).select(
            *laps.columns, (odds / (1 + odds)).alias("stop_probability")
        )


def stop_forecasts(
    lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame
) -> DataFrame:
    """Return the predicted stop probability and actual outcome for each held-out lap."""
    is_held_out = is_held_out_season(filter_valid_laps(lap_times), races)
    timed_laps = build_lap_timeline(lap_times, pit_stops).filter(
        F.isnotnull("milliseconds")
    )
    laps = (
        with_race_columns(timed_laps, races, "year", "circuit_id", required=False)
        .filter(F.isnotnull("year"))
        .select(*LAP_KEY, "year", "circuit_id", "is_pit_lap", "stint", "last_stop_lap")
    )
    laps = materialize(laps, "laps")
    model = PitWindowModel.fit(laps.filter(~is_held_out))
    return model.predict(laps.filter(is_held_out)).select(
        *LAP_KEY,
        F.col("is_pit_lap").cast("int").alias("has_stopped"),
        "stop_probability",
    )


def _smooth_rate(stop_count: Column, lap_count: Column, prior_rate: Column) -> Column:
    return (stop_count + _PRIOR_LAPS * prior_rate) / (lap_count + _PRIOR_LAPS)


def _build_features(
    laps: DataFrame, distances: DataFrame, fallback_distance: int
) -> DataFrame:
    def bucketize_progress(lap_col: str) -> Column:
        """Bucket a lap by fraction of the modal distance. Laps beyond it share the last bucket."""
        bucket = F.ceil(
            F.col(lap_col)
            / F.coalesce("distance", F.lit(fallback_distance))
            * _PROGRESS_STEPS
        )
        return clip(bucket, 0, _PROGRESS_STEPS + 1)

    return join_skewed(laps, distances, ["circuit_id"], "left").withColumns(
        {
            "stint_no": F.least("stint", F.lit(_LAST_STINT_NO)),
            "progress": bucketize_progress("lap"),
            "last_stop_progress": bucketize_progress("last_stop_lap"),
        }
    )
