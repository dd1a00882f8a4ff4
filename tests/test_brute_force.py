"""Check graph, rating, profile and sketch queries against brute-force Python implementations."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import permutations

import numpy as np

from pitwall.analytics import squads
from pitwall.sql_definitions import sql_definition
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    collect_sorted_rows,
    run_sql,
)


def get_teammate_pairs(rows):
    by_squad = defaultdict(list)
    for row in rows:
        if None not in (row["race_id"], row["constructor_id"], row["driver_id"]):
            by_squad[row["race_id"], row["constructor_id"]].append(row)
    pairs = (pair for squad in by_squad.values() for pair in permutations(squad, 2))
    return [(a, b) for a, b in pairs if a["driver_id"] != b["driver_id"]]


def get_teammate_sets(data_dir):
    results = run_sql(
        data_dir, "SELECT * FROM results WHERE driver_id IS NOT NULL"
    ).to_pylist()
    teammates = {row["driver_id"]: set() for row in results}
    for a, b in get_teammate_pairs(results):
        teammates[a["driver_id"]].add(b["driver_id"])
    return teammates


def distances(teammates, source):
    hops, queue = {source: 0}, [source]
    for current in queue:
        for neighbour in teammates[current] - hops.keys():
            hops[neighbour] = hops[current] + 1
            queue.append(neighbour)
    return hops


def get_head_to_head_results(data_dir):
    """Return the race, winner and loser IDs for each teammate head-to-head."""
    ranked_entries = [
        row
        for row in run_sql_definition(data_dir, "entries")
        if row["position_order"] is not None
    ]
    return [
        (a["race_id"], a["driver_id"], b["driver_id"])
        for a, b in get_teammate_pairs(ranked_entries)
        if a["position_order"] < b["position_order"]
    ]


def get_laps_with_circuit_and_year(data_dir, column, condition):
    races_sql = sql_definition("race_attributes")
    return collect_sorted_rows(
        run_sql(
            data_dir,
            f"SELECT circuit_id, year, {column} FROM lap_times JOIN ({races_sql}) USING (race_id) "
            f"WHERE {condition} AND circuit_id IS NOT NULL AND year IS NOT NULL",
        )
    )


def test_large_squad_yields_each_pair_exactly_once(spark):
    members_df = spark.range(2_100).selectExpr(
        "1 race_id", "1 constructor_id", "id driver_id"
    )
    pairs_df = squads.build_teammate_pairs(squads.with_squad_size(members_df))
    teammate_id_sums_df = pairs_df.groupBy("a.driver_id").agg({"b.driver_id": "sum"})
    assert_rows_equal(
        teammate_id_sums_df,
        [(driver_id, sum(range(2_100)) - driver_id) for driver_id in range(2_100)],
    )
