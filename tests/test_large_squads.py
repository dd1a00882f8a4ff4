"""Test teammate jobs on squads that are too large to self-join in a single task."""

from __future__ import annotations

import re

from pitwall.analytics.squads import build_teammate_pairs, with_squad_size
from pitwall.analytics.teammates import find_teammate_components
from tests.support import assert_rows_equal, get_final_plan


def test_block_self_join_uses_shuffle_not_broadcast(spark):
    members_df = spark.range(1_500).selectExpr(
        "1 race_id", "1 constructor_id", "id driver_id"
    )
    pair_count_df = build_teammate_pairs(with_squad_size(members_df)).groupBy().count()
    plan = get_final_plan(pair_count_df)
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\([^)]*a_block[^)]*b_block", plan)
    assert_rows_equal(pair_count_df, [(1_500 * 1_499,)])


def test_teammates_are_counted_across_overlapping_large_squads(spark):
    """Over four races, drivers are grouped into one team, by grid row, by grid column and in pairs."""
    grid_size = 70
    teams_expr = f"array(0, id div {grid_size}, id % {grid_size}, (id + 1) div 2)"
    results_df = spark.range(grid_size**2).selectExpr(
        "id driver_id", f"posexplode({teams_expr}) AS (race_id, constructor_id)"
    )
    extra_driver_df = spark.range(1).selectExpr("-1L", "3", "0L")
    counts_df = (
        find_teammate_components(results_df.union(extra_driver_df))
        .groupBy("teammates")
        .count()
    )
    assert_rows_equal(
        counts_df, [(1, 1), (grid_size**2, 1), (grid_size**2 - 1, grid_size**2 - 1)]
    )
