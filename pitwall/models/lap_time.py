"""Forecast a driver's next lap time from the race so far.

The forecast is the car's recent pace times a factor, plus the duration of any stop just made. The
factor is the median over training laps with the same feature values, which minimises the absolute
error. Fitting is a single aggregation, so it uses every training lap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.entities import (
    entry_lap_window,
    build_lap_timeline,
    adjacent_lap_value,
    filter_valid_laps,
    with_race_columns,
)
from pitwall.functions.expressions import clip
from pitwall.models.holdout import is_held_out_season
from pitwall.operators.joins import join_skewed
from pitwall.scratch import materialize
from pitwall.specs import ENTRY_KEY, LAP_KEY

# Feature sets at two granularities. Every column has low cardinality.
_COARSE_FEATURES = ("phase", "slowed_for")
_FINE_FEATURES = (*_COARSE_FEATURES, "field_level", "own_level")
_MIN_EXAMPLES = 10

_RECENT_LAPS = 9
# Ratios are stored as integer basis points, so that sums do not depend on row order.
_BASIS_POINT_SCALE = 10_000
_SLOWDOWN_THRESHOLD_BPS = 11_500
_OWN_LEVEL_STEP = 40
_FIELD_LEVEL_STEP = 300


@dataclass(frozen=True)
class LapTimeModel:
    """Fine and coarse pace factors for each feature combination with enough training examples."""

    detailed: DataFrame
    broad: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> LapTimeModel:
        """Fit on the rows of :func:`build_lap_features` with a non-null ``next_ms``."""
        factor = _to_basis_points(
            (F.col("next_ms") - F.col("stop_ms")) / F.col("pace_ms")
        )
        labelled = features.filter(F.col("next_ms").isNotNull())
        histogram = labelled.groupBy(*_FINE_FEATURES, factor.alias("factor")).count()
        histogram = materialize(histogram, "factors")

        def compute_medians(
            feature_cols: tuple[str, ...], output_col: str
        ) -> DataFrame:
            median = F.percentile("factor", 0.5, F.col("count")) / _BASIS_POINT_SCALE
            supported_median = F.when(F.sum("count") >= _MIN_EXAMPLES, median)
            return histogram.groupBy(*feature_cols).agg(
                supported_median.alias(output_col)
            )

        return cls(
            compute_medians(_FINE_FEATURES, "detailed_factor"),
            compute_medians(_COARSE_FEATURES, "broad_factor"),
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_ms``, the forecast time of the next lap, to each row."""
        factor = F.coalesce("detailed_factor", "broad_factor", F.lit(1.0))
        # Safe to broadcast: low-cardinality features limit both tables to a few thousand rows.
        return (
            features.join(F.broadcast(self.detailed), list(_FINE_FEATURES), "left")
            .join(F.broadcast(self.broad), list(_COARSE_FEATURES), "left")
            .withColumn("predicted_ms", F.col("pace_ms") * factor + F.col("stop_ms"))
        )


def build_lap_features(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Build the features known at the end of each timed lap, and the nullable label ``next_ms``."""
    lap_ms = F.col("milliseconds")
    pace_ms = F.col("pace_ms")
    # A low quantile of the recent laps is robust to stops, slow laps and a single bad reading.
    recent_window = entry_lap_window().rowsBetween(1 - _RECENT_LAPS, Window.currentRow)
    recent_times = F.sort_array(F.collect_list(lap_ms).over(recent_window))
    phase = (
        F.when(F.col("is_pit_lap") & F.isnull("stop_ms"), "untimed_stop")
        .when(F.col("is_pit_lap"), "stop")
        .when(F.col("is_out_lap"), "out_lap")
        .when(F.col("lap") == 1, "start")
        .otherwise("racing")
    )
    laps = (
        build_lap_timeline(lap_times, pit_stops)
        .filter(lap_ms.isNotNull())
        .withColumns(
            {
                "recent": recent_times,
                "next_ms": adjacent_lap_value(lap_ms, 1),
                "phase": phase,
            }
        )
        .withColumn("pace_ms", F.get("recent", (F.size("recent") / 4).cast("int")))
        .withColumn("ratio", _to_basis_points(lap_ms / pace_ms))
        .select(*LAP_KEY, "phase", pace_ms, "ratio", "stop_ms", "next_ms")
        .fillna({"stop_ms": 0})
    )
    laps = materialize(laps, "situations")
    own_level = clip(
        F.rint((F.col("ratio") - _BASIS_POINT_SCALE) / _OWN_LEVEL_STEP), -5, 8
    )
    return (
        join_skewed(
            laps,
            materialize(_find_field_slowdowns(laps), "field"),
            ["race_id", "lap"],
            "left",
        )
        .fillna(0, ["field_level", "slowed_for"])
        .withColumn("own_level", own_level.cast("int"))
    )


def next_lap_forecasts(
    lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame
) -> DataFrame:
    """Return the predicted and actual time of each held-out lap that follows a timed lap."""
    is_held_out = is_held_out_season(filter_valid_laps(lap_times), races)
    features = with_race_columns(
        build_lap_features(lap_times, pit_stops), races, "year"
    )
    model = LapTimeModel.fit(features.filter(~is_held_out))
    return model.predict(features.filter(is_held_out & F.isnotnull("next_ms"))).select(
        *ENTRY_KEY,
        (F.col("lap") + 1).alias("lap"),
        F.col("next_ms").alias("actual_ms"),
        "predicted_ms",
    )


def _to_basis_points(ratio: Column) -> Column:
    """Clip a lap time ratio to [0.5, 2.0] and convert it to integer basis points."""
    return F.rint(clip(ratio, 0.5, 2.0) * _BASIS_POINT_SCALE).cast("int")


def _find_field_slowdowns(laps: DataFrame) -> DataFrame:
    """Return laps with a field-wide slowdown, its severity, and a rolling count of such laps."""
    slowdowns = (
        laps.filter(F.col("phase") == "racing")
        .groupBy("race_id", "lap")
        .agg(F.avg("ratio").alias("ratio"))
        .filter(F.col("ratio") > _SLOWDOWN_THRESHOLD_BPS)
    )
    recent_window = (
        Window.partitionBy("race_id")
        .orderBy(F.col("lap").cast("long"))
        .rangeBetween(-5, 0)
    )
    return slowdowns.select(
        "race_id",
        "lap",
        F.floor((F.col("ratio") - _BASIS_POINT_SCALE) / _FIELD_LEVEL_STEP).alias(
            "field_level"
        ),
        F.count("*").over(recent_window).alias("slowed_for"),
    )
