"""Qualifying gaps, outcome probabilities by grid slot, and car survival curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.entities import deduplicate_entries, with_race_columns
from pitwall.functions.text import lap_time_ms
from pitwall.operators.joins import join_skewed
from pitwall.operators.ordered import with_rank
from pitwall.operators.rows import all_not_null
from pitwall.specs import ENTRY_KEY


def compute_qualifying_gaps(qualifying: DataFrame) -> DataFrame:
    """Compute the best qualifying time, gap, rank and last timed stage per driver and race."""
    times = qualifying.filter(all_not_null(*ENTRY_KEY)).select(
        *ENTRY_KEY,
        *(
            F.nullifzero(lap_time_ms(F.col(f"{stage}_lap_time"))).alias(stage)
            for stage in ("q1", "q2", "q3")
        ),
    )
    last_stage = (
        F.when(F.isnotnull("q3"), 3)
        .when(F.isnotnull("q2"), 2)
        .when(F.isnotnull("q1"), 1)
    )
    best_times = times.groupBy(*ENTRY_KEY).agg(
        F.max(last_stage.otherwise(0)).alias("last_stage"),
        F.min(F.least("q1", "q2", "q3")).alias("best_ms"),
    )
    best = F.col("best_ms")
    fastest = F.col("fastest_ms")
    ranked = with_rank(
        best_times, ["race_id"], [best.isNull(), best], "time_rank", census=qualifying
    )
    fastest_per_race = best_times.groupBy("race_id").agg(
        F.min(best).alias("fastest_ms")
    )
    return join_skewed(ranked, fastest_per_race, ["race_id"]).select(
        *ENTRY_KEY,
        "last_stage",
        best,
        (best - fastest).alias("gap_ms"),
        (best / fastest).alias("time_ratio"),
        F.when(best.isNotNull(), F.col("time_rank")).alias("time_rank"),
    )


def compute_grid_outcomes(results: DataFrame) -> DataFrame:
    """Compute the empirical probability of each finishing position or retirement per grid slot."""
    outcome = F.coalesce(F.col("position").cast("string"), F.lit("abandoned"))
    outcome_counts = (
        deduplicate_entries(results, "grid", "position")
        .filter(all_not_null("grid"))
        .groupBy("grid", outcome.alias("outcome"))
        .agg(F.count("*").alias("entries"))
    )
    grid_totals = outcome_counts.groupBy("grid").agg(F.sum("entries").alias("starts"))
    return join_skewed(outcome_counts, grid_totals, ["grid"]).select(
        "grid",
        "outcome",
        "entries",
        (F.col("entries") / F.col("starts")).alias("share"),
    )


def estimate_survival_curves(results: DataFrame, races: DataFrame) -> DataFrame:
    """Estimate each circuit's Kaplan-Meier curve of car survival by lap count.

    Finishers are right-censored at their last lap. Rows are pre-aggregated, so each window
    partition has only one row per lap count.
    """
    starts = deduplicate_entries(results, "laps", "position").filter(F.col("laps") >= 0)
    counts_by_lap = (
        with_race_columns(starts, races, "circuit_id")
        .groupBy("circuit_id", "laps")
        .agg(
            F.count("*").alias("ended"),
            F.count_if(F.isnull("position")).alias("abandonments"),
        )
    )
    circuit_window = Window.partitionBy("circuit_id")
    at_risk = F.sum("ended").over(circuit_window.orderBy(F.desc("laps")))
    lap_survival_prob = 1 - F.col("abandonments") / F.col("at_risk")
    return (
        counts_by_lap.select(
            "circuit_id", "laps", at_risk.alias("at_risk"), "abandonments"
        )
        .filter(F.col("abandonments") > 0)
        .withColumn(
            "survival",
            F.product(lap_survival_prob).over(circuit_window.orderBy("laps")),
        )
    )
