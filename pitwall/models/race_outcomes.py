"""Predict each starter's win and abandonment probabilities from pre-race features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.entities import deduplicate_entries, with_race_columns
from pitwall.functions import outcomes
from pitwall.models.holdout import is_held_out_season
from pitwall.operators.joins import join_skewed
from pitwall.scratch import materialize
from pitwall.specs import ENTRY_KEY

# Target encoding pseudo-count, which shrinks categories with few starts towards the global mean.
_PRIOR_STARTS = 20
# Grid slots imputed for pit lane starts and for unknown grid positions.
_PIT_LANE_SLOT = 21
_UNKNOWN_SLOT = 10


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression that scores rows with a native column expression."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, feature_cols: Sequence[str]
    ) -> LogisticModel:
        """Fit on ``df``, returning an intercept-only model if either class is missing."""
        positives, negatives = df.agg(
            *(F.count_if(F.col(label_col) == v) for v in (1, 0))
        ).first()
        if not (positives and negatives):
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        vectors = df.select(
            label_col, array_to_vector(F.array(*feature_cols)).alias("features")
        )
        model = LogisticRegression(labelCol=label_col, regParam=1e-3).fit(vectors)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.tolist(), strict=True)),
        )

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def predict_win_probabilities(
    results: DataFrame, races: DataFrame, qualifying: DataFrame
) -> DataFrame:
    """Predict the win probability for each entry in the held-out seasons.

    The features are grid slot, qualifying position, and the driver's and team's results in earlier
    seasons relative to the rest of the race's field.
    """
    q_positions = deduplicate_entries(qualifying, "position").withColumnRenamed(
        "position", "q_position"
    )
    starters = materialize(
        _get_starters(results, races).join(q_positions, list(ENTRY_KEY), "left"),
        "starters",
    )
    is_held_out = is_held_out_season(starters, races)
    finish_score = F.when(F.col("position") > 0, 1 / F.sqrt("position")).otherwise(0.0)
    features = _with_target_encoding(
        starters, ~is_held_out, finish_score, ["driver_id", "constructor_id"]
    )

    strength = F.col("driver_id_record") + F.col("constructor_id_record")
    field_strengths = features.groupBy("race_id").agg(
        F.avg(strength).alias("field_record")
    )
    q_position = F.when(F.col("q_position") > 0, F.col("q_position"))
    slot = F.coalesce(_grid_slot(), q_position, F.lit(_UNKNOWN_SLOT))
    features = join_skewed(features, field_strengths, ["race_id"]).withColumns(
        {
            "log_slot": F.log(slot),
            "log_qualified": F.log(F.coalesce(q_position, slot)),
            "slot": F.least(slot, F.lit(_PIT_LANE_SLOT)),
            "has_won": outcomes.has_won(F.col("position")),
        }
    )
    feature_cols = [
        "slot",
        "log_slot",
        "log_qualified",
        "driver_id_record",
        "constructor_id_record",
        "field_record",
    ]
    return _fit_and_predict(
        features, is_held_out, "has_won", feature_cols, "win_probability"
    )


def predict_abandon_risks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Predict the abandonment probability for each entry in the held-out seasons.

    The features are grid slot and the historical abandonment rates of the team, circuit and driver.
    """
    has_abandoned = outcomes.has_abandoned(F.col("position"))
    starters = materialize(_get_starters(results, races), "starters")
    is_held_out = is_held_out_season(starters, races)
    category_cols = ["constructor_id", "circuit_id", "driver_id"]
    slot = F.least(
        F.coalesce(_grid_slot(), F.lit(_UNKNOWN_SLOT)), F.lit(_PIT_LANE_SLOT)
    )
    features = _with_target_encoding(
        starters, ~is_held_out, has_abandoned, category_cols
    ).withColumns({"slot": slot, "has_abandoned": has_abandoned})
    feature_cols = [
        "slot",
        *(f"{category_col}_record" for category_col in category_cols),
    ]
    return _fit_and_predict(
        features, is_held_out, "has_abandoned", feature_cols, "abandon_probability"
    )


def _get_starters(results: DataFrame, races: DataFrame) -> DataFrame:
    entries = deduplicate_entries(results, "constructor_id", "grid", "position")
    return with_race_columns(
        entries, races, "year", "circuit_id", required=False
    ).filter("year IS NOT NULL")


def _grid_slot() -> Column:
    grid = F.col("grid")
    return F.when(grid > 0, grid).when(grid == 0, _PIT_LANE_SLOT)


def _with_target_encoding(
    starters: DataFrame,
    is_training: Column,
    target: Column,
    category_cols: Sequence[str],
) -> DataFrame:
    """Add ``<category_col>_record``: the category's smoothed offset from the mean training target.

    Each training row is encoded without its own season to prevent target leakage. Otherwise the
    model would overfit to the encodings and generalise poorly to unseen seasons.
    """
    train_df = starters.filter(is_training)
    global_mean = train_df.agg(F.avg(target)).first()[0] or 0.0
    encoded = starters
    for category_col in category_cols:
        season_totals = train_df.groupBy(category_col, "year").agg(
            F.sum(target - global_mean).alias("own_excess"),
            F.count("*").alias("own_starts"),
        )
        totals = season_totals.groupBy(category_col).agg(
            F.sum("own_excess").alias("excess"), F.sum("own_starts").alias("starts")
        )
        sum_cols = ["excess", "starts", "own_excess", "own_starts"]
        encoded = join_skewed(encoded, totals, [category_col], "left")
        encoded = join_skewed(
            encoded, season_totals, [category_col, "year"], "left"
        ).fillna(0, sum_cols)
        encoding = F.expr(
            f"(excess - own_excess) / (starts - own_starts + {_PRIOR_STARTS})"
        )
        encoded = encoded.withColumn(f"{category_col}_record", encoding).drop(*sum_cols)
    return encoded


def _fit_and_predict(
    df: DataFrame,
    is_held_out: Column,
    label_col: str,
    feature_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    df = materialize(
        df.select(*ENTRY_KEY, "year", label_col, *feature_cols), "features"
    )
    model = LogisticModel.fit(df.filter(~is_held_out), label_col, feature_cols)
    return (
        df.filter(is_held_out)
        .withColumn(output_col, model.probability())
        .drop(*feature_cols)
    )
