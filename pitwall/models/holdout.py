"""Temporal train/test split for all forecasts: train on earlier seasons and test on the latest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.entities import with_race_columns

HELD_OUT_SEASONS = 3


def is_held_out_season(df: DataFrame, races: DataFrame) -> Column:
    """Return a predicate on ``year`` matching the latest ``HELD_OUT_SEASONS`` seasons in ``df``."""
    seasons_df = (
        with_race_columns(df.select("race_id").distinct(), races, "year")
        .select("year")
        .distinct()
    )
    latest_seasons = seasons_df.orderBy(F.desc("year")).take(HELD_OUT_SEASONS)
    return F.col("year") >= latest_seasons[-1].year if latest_seasons else F.lit(True)
