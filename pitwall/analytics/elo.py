"""Driver Elo ratings, updated once per season from actual versus expected head-to-head wins."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.squads import (
    SQUAD_KEY,
    in_small_squad,
    get_ranked_entries,
    build_teammate_pairs,
    with_squad_size,
)
from pitwall.entities import with_race_columns
from pitwall.operators.joins import join_skewed
from pitwall.operators.ordered import sum_before, with_running_aggregates
from pitwall.operators.rows import empty_table, union_all
from pitwall.scratch import materialize

INITIAL_RATING = 1500.0
SEASON_K_FACTOR = 320
MIN_DUELS = 10

_SCHEMA = (
    "year int, driver_id bigint, duels bigint, wins bigint, "
    "rating_before double, rating_after double"
)
# Interpolation grid for scoring large squads: its spacing and the offsets used around each rating.
_GRID_STEP = 10.0
_GRID_OFFSETS = range(-4, 6)


def compute_season_ratings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Return duels, wins and pre- and post-season ratings for each driver and season with a duel.

    All duels in a season use the pre-season ratings, so each season runs as one job.
    """
    entries = with_squad_size(
        with_race_columns(get_ranked_entries(results), races, "year")
    )
    driver_position = F.col("a.position_order")
    opponent_position = F.col("b.position_order")
    matchups = (
        build_teammate_pairs(entries.filter(in_small_squad()))
        .filter(driver_position != opponent_position)
        .groupBy("a.year", "a.driver_id", F.col("b.driver_id").alias("opponent_id"))
        .agg(
            F.count("*").alias("duels"),
            F.count_if(driver_position < opponent_position).alias("wins"),
        )
    )
    matchups = materialize(matchups.sortWithinPartitions("year"), "matchups")

    history = season_ratings = empty_table(results.sparkSession, _SCHEMA)
    # Safe to collect: one row per season.
    seasons = entries.groupBy("year").agg(F.bool_or(~in_small_squad())).collect()
    for year, has_large_squad in sorted(seasons):
        in_season = F.col("year") == year
        ratings = season_ratings.selectExpr("driver_id", "rating_after AS rating")
        score_dfs = [ratings, _score_matchups(matchups.filter(in_season), ratings)]
        if has_large_squad:
            large_squad_entries = _with_rating(
                entries.filter(in_season & ~in_small_squad()), ratings
            )
            score_dfs.append(_score_large_squads(large_squad_entries))
        season_ratings = materialize(
            _update_season_ratings(year, union_all(score_dfs)), "season"
        )
        history = history.union(season_ratings)
    return history.filter(F.col("duels") > 0)


def _with_rating(df: DataFrame, ratings: DataFrame) -> DataFrame:
    join_key, rating_col = ratings.columns
    return df.join(ratings, join_key, "left").fillna({rating_col: INITIAL_RATING})


def _win_probability(opponent_rating: Column) -> Column:
    return 1 / (1 + F.pow(10.0, (opponent_rating - F.col("rating")) / 400))


def _score_matchups(matchups: DataFrame, ratings: DataFrame) -> DataFrame:
    rated_matchups = _with_rating(
        _with_rating(matchups, ratings), ratings.toDF("opponent_id", "opposed")
    )
    return rated_matchups.withColumn(
        "expected", F.col("duels") * _win_probability(F.col("opposed"))
    )


def _score_large_squads(entries: DataFrame) -> DataFrame:
    """Return partial sums of each driver's duels, wins and expected wins without a pairwise join.

    Win probability is a smooth function of the opponent's rating, so it can be interpolated from
    the ten nearest grid ratings to within rounding error. Summing the interpolation weights reduces
    a squad of any size to a few hundred grid points. Each driver is scored against the whole
    squad's grid points, minus the contribution of drivers in the same finishing position.
    """
    entries = materialize(entries, "large-squads")
    position_key = [*SQUAD_KEY, "position_order"]
    tie_counts = entries.groupBy(*position_key).agg(F.count("*").alias("tied"))
    running_aggs = {"wins": sum_before(F.col("tied"))}
    wins_by_position = with_running_aggregates(
        tie_counts,
        SQUAD_KEY,
        [-F.col("position_order").cast("long")],
        running_aggs,
        entries,
    )
    score_dfs = [
        join_skewed(entries, wins_by_position, position_key).withColumn(
            "duels", F.expr("squad_size - tied")
        )
    ]

    grid_weights = entries.select(
        *position_key, F.inline(_interpolation_weights(F.col("rating")))
    )
    for group_cols, sign in ((SQUAD_KEY, 1), (position_key, -1)):
        opponent_weights = grid_weights.groupBy(*group_cols, "opposed").agg(
            F.sum("weight").alias("weight")
        )
        expected_wins = sign * F.col("weight") * _win_probability(F.col("opposed"))
        score_dfs.append(
            join_skewed(entries, opponent_weights, group_cols).withColumn(
                "expected", expected_wins
            )
        )
    return union_all(score_dfs)


def _interpolation_weights(rating: Column) -> Column:
    """Return the grid ratings (``opposed``) around ``rating`` with their Lagrange ``weight``."""
    grid_index = F.floor(rating / _GRID_STEP)
    offset = rating / _GRID_STEP - grid_index
    weighted_points = []
    for point in _GRID_OFFSETS:
        other_points = [other for other in _GRID_OFFSETS if other != point]
        weight = math.prod((offset - other) / (point - other) for other in other_points)
        grid_rating = (grid_index + point) * _GRID_STEP
        weighted_points.append(
            F.struct(grid_rating.alias("opposed"), weight.alias("weight"))
        )
    return F.array(*weighted_points)


def _update_season_ratings(year: int, scores: DataFrame) -> DataFrame:
    """Return one updated rating per driver seen so far, unchanged if they had no duel this year."""
    excess_wins_sql = "zeroifnull(sum(wins) - sum(expected))"
    totals = scores.groupBy("driver_id").agg(
        F.sum("duels").alias("duels"),
        F.sum("wins").alias("wins"),
        F.min("rating").alias("rating_before"),
        F.expr(
            f"min(rating) + {SEASON_K_FACTOR} * {excess_wins_sql} / greatest(sum(duels), {MIN_DUELS})"
        ).alias("rating_after"),
    )
    return totals.select(F.lit(year).alias("year"), "*")
