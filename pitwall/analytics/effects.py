"""Decomposition of race pace into driver and constructor effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.pace import collect_lap_times_by_entry
from pitwall.entities import deduplicate_entries
from pitwall.functions.expressions import clip
from pitwall.operators.fixed_point import solve_fixed_point
from pitwall.operators.rows import all_not_null, union_all
from pitwall.scratch import materialize
from pitwall.specs import ENTRY_KEY

# Clip each entry's relative deviation from the race median so that one outlier cannot dominate.
MAX_DEVIATION = 0.1

_NODE_KEY = ["is_team", "id"]
_TARGET_KEY = ["to_is_team", "to_id"]


def estimate_pace_effects(
    lap_times: DataFrame,
    results: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Estimate a ``pace_factor`` for each driver and team; below 1 is faster than the field.

    Fits a ridge regression with one effect per driver and per team. The normal equations are
    scaled to a unit diagonal, which gives a symmetric fixed-point system over the bipartite
    driver-team graph.
    """
    edges = _build_driver_team_edges(lap_times, results)
    scale = F.sqrt(F.sum("races") + penalty)
    nodes = edges.groupBy(*_NODE_KEY).agg(
        F.sum("races").alias("observations"),
        scale.alias("scale"),
        (F.sum("deviation") / scale).alias("constant"),
    )
    nodes = materialize(nodes, "subjects")

    scales = nodes.select(*_NODE_KEY, "scale")
    weight = -F.col("races") / (F.col("scale") * F.col("to_scale"))
    weighted_edges = (
        edges.join(scales, _NODE_KEY)
        .join(scales.toDF(*_TARGET_KEY, "to_scale"), _TARGET_KEY)
        .select(*_NODE_KEY, *_TARGET_KEY, weight.alias("weight"))
    )
    solution = solve_fixed_point(nodes, weighted_edges, _NODE_KEY, tolerance)
    return nodes.join(solution, _NODE_KEY).select(
        F.when(F.col("is_team"), "constructor").otherwise("driver").alias("kind"),
        F.col("id").alias("subject_id"),
        "observations",
        (1 + F.col("value") / F.col("scale")).alias("pace_factor"),
    )


def _build_driver_team_edges(lap_times: DataFrame, results: DataFrame) -> DataFrame:
    """Build bidirectional driver-team edges with a ``races`` count and total ``deviation``."""
    entry_teams = deduplicate_entries(results, "constructor_id").filter(
        all_not_null("constructor_id")
    )
    pace_ratio = F.col("median_ms") / F.col("race_median_ms")
    deviation = clip(pace_ratio - 1, -MAX_DEVIATION, MAX_DEVIATION)
    driver_team_totals = (
        collect_lap_times_by_entry(lap_times)
        .join(entry_teams, list(ENTRY_KEY))
        .groupBy("driver_id", "constructor_id")
        .agg(F.count("*").alias("races"), F.sum(deviation).alias("deviation"))
    )
    driver_team_totals = materialize(driver_team_totals, "seats")
    driver_node = (F.lit(False), "driver_id")
    team_node = (F.lit(True), "constructor_id")
    measure_cols = ("races", "deviation")
    return union_all(
        driver_team_totals.select(*src, *dst, *measure_cols).toDF(
            *_NODE_KEY, *_TARGET_KEY, *measure_cols
        )
        for src, dst in ((driver_node, team_node), (team_node, driver_node))
    )
