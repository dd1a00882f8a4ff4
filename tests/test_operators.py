"""Test the generic operators against brute-force results and under key skew."""

from __future__ import annotations

import re
import statistics
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators import ordered
from pitwall.operators.fixed_point import solve_fixed_point
from pitwall.operators.graph import connected_components
from pitwall.operators.joins import join_skewed, filter_by_keys
from pitwall.operators.rows import constant_table, rename, repeat_rows, with_column_once
from pitwall.operators.runs import aggregate_consecutive_runs, merge_intervals
from pitwall.scratch import materialize
from tests.support import assert_rows_equal, get_final_plan, session_settings

# Rows are (group, unique ID, value). Group 0 holds half of the rows, and most of its values tie.
_RANDOM = Random(1)
ROWS = [
    (
        _RANDOM.choice([0, _RANDOM.randrange(1, 1_500)]),
        index,
        _RANDOM.choice([5, 5, index % 97]),
    )
    for index in range(6_000)
]
GROUPS = {group: [] for group, _, _ in ROWS}
for _group, _index, _value in sorted(ROWS, key=lambda row: (row[2], row[1])):
    GROUPS[_group].append((_value, _index))


@pytest.fixture(
    params=["100000", "100", "0"], ids=["no group split", "one split", "all split"]
)
def rows(request, spark):
    with session_settings(spark, {ordered.MAX_GROUP_ROWS: request.param}):
        yield spark.createDataFrame(ROWS, "team int, id int, value int")


def test_running_aggregates(rows):
    aggregates = {
        "count": ordered.count_before(),
        "sum": ordered.sum_before(F.col("value")),
        "least_id": ordered.min_before(F.col("id")),
        "previous": ordered.row_before(["value", "id"]),
    }
    expected = []
    for group, members in GROUPS.items():
        total, min_id, previous_id = 0, None, None
        for position, (value, row_id) in enumerate(members):
            expected.append(
                (group, row_id, value, position, total, min_id, previous_id)
            )
            total, previous_id = total + value, row_id
            min_id = row_id if min_id is None else min(min_id, row_id)
    result_df = ordered.with_running_aggregates(
        rows, ["team"], ["value", "id"], aggregates
    )
    assert_rows_equal(result_df.withColumn("previous", F.col("previous.id")), expected)


def test_ties_share_a_rank(rows):
    expected = [
        (group, row_id, value, 1 + sum(other > value for other, _ in GROUPS[group]))
        for group, row_id, value in ROWS
    ]
    assert_rows_equal(
        ordered.with_rank(rows, ["team"], [-F.col("value")], "rank", rows), expected
    )


@pytest.mark.parametrize(("column", "place"), [("value", 0), ("id", 1)])
def test_medians_are_exact(rows, column, place):
    expected = [
        (group, float(statistics.median(member[place] for member in members)))
        for group, members in GROUPS.items()
    ]
    assert_rows_equal(ordered.medians(rows, ["team"], column, "median"), expected)


def test_with_median_adds_group_median_when_min_count_is_met(rows):
    def compute_median(group, parity):
        values = [
            row_id for _, row_id in GROUPS[group] if row_id % 2 == parity and row_id % 5
        ]
        return float(statistics.median(values)) if len(values) >= 2 else None

    medians = {
        (group, parity): compute_median(group, parity)
        for group in GROUPS
        for parity in (0, 1)
    }
    expected = [
        (group, row_id, row_id % 2, medians[group, row_id % 2])
        for group, row_id, _ in ROWS
    ]
    parity_df = rows.selectExpr("team", "id", "id % 2 AS parity")
    value = F.when(F.col("id") % 5 != 0, F.col("id"))
    assert_rows_equal(
        ordered.with_median(parity_df, ["team", "parity"], value, "median", 2), expected
    )


def test_group_sizes_are_computed_once_per_grouping(spark, monkeypatch):
    df = spark.range(9).withColumn("team", F.col("id") % 2)
    take_calls = []
    original_take = type(df).take
    monkeypatch.setattr(
        type(df), "take", lambda *args: take_calls.append(args) or original_take(*args)
    )
    for group_col in ("team", "team", "id"):
        ordered.with_rank(df, [group_col], ["id"], "rank", census=df)
    assert len(take_calls) == 2


def test_oversized_group_is_split_across_partitions(spark):
    settings = {
        ordered.MAX_GROUP_ROWS: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        single_group_df = spark.range(80_000).withColumn("team", F.lit(1))
        result_df = ordered.with_running_aggregates(
            single_group_df, ["team"], ["id"], {"n": ordered.count_before()}
        )
        partition_counts = (
            result_df.filter("n = id").groupBy(F.spark_partition_id()).count().collect()
        )
    assert sum(row[1] for row in partition_counts) == 80_000
    assert max(row[1] for row in partition_counts) < 40_000


def test_join_skewed_splits_hot_key_between_aggregations_on_join_key(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    facts_df = spark.range(100_000).selectExpr(
        "if(id % 3 > 0, 1, id % 500) AS key", "id AS value"
    )
    labels_df = (
        spark.range(1_000)
        .groupBy(F.expr("id % 500 AS key"))
        .agg(F.min("id").alias("label"))
    )

    def get_aggregation_plan(joined_df):
        return get_final_plan(
            joined_df.groupBy("key").agg(F.sum("value"), F.sum("label"))
        )

    with session_settings(spark, settings):
        assert "skew=true" not in get_aggregation_plan(facts_df.join(labels_df, "key"))
        assert "skew=true" in get_aggregation_plan(
            join_skewed(facts_df, labels_df, ["key"])
        )


@pytest.mark.parametrize("other_type", ["int", "double", "decimal(5, 1)"])
def test_join_skewed_coerces_key_types_like_regular_join(spark, other_type):
    right_df = spark.range(3, 9).select(F.col("id").cast(other_type))
    assert_rows_equal(join_skewed(spark.range(5), right_df, ["id"]), [(3,), (4,)])


@pytest.mark.parametrize(
    "wanted", [[], [7, 7, 90], range(0, 300, 2), range(0, 4_000, 3)], ids=len
)
def test_filter_by_keys_uses_predicate_pushdown(spark, wanted):
    stored_df = materialize(spark.range(200), "ids")
    filtered_df = filter_by_keys(
        stored_df,
        spark.createDataFrame([(key,) for key in [*wanted, None]], "id bigint"),
    )
    assert_rows_equal(filtered_df, [(key,) for key in set(wanted) if key < 200])
    assert not wanted or re.search(
        r"PushedFilters: \[.*(Or|In)\(", get_final_plan(filtered_df)
    )


def test_repeat_rows_handles_zero_null_and_large_counts(spark):
    counts_df = spark.createDataFrame([(0,), (1,), (250_001,), (None,)], "times bigint")
    assert_rows_equal(
        repeat_rows(counts_df, F.col("times")).groupBy("times").count(),
        [(1, 1), (250_001,) * 2],
    )


def test_renames_do_not_cascade(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, other int")
    assert rename(df, {"a": "b", "b": "c", "absent": "d"}).columns == [
        "b",
        "c",
        "other",
    ]


def test_filters_do_not_recompute_expensive_column(spark):
    df = with_column_once(spark.range(3), "digest", F.sha1(F.col("id").cast("string")))
    assert (
        get_final_plan(df.filter("digest > 'a' AND digest < 'f'")).count("sha1(") == 1
    )


def test_consecutive_runs(spark):
    numbers = [(1, n) for n in (-(2**31), -1, 0, 1, 3, 2**31 - 1)] + [(2, 2)]
    df = spark.createDataFrame(numbers, "team int, n int")
    assert_rows_equal(
        aggregate_consecutive_runs(df, ["team"], "n", F.min("n"), F.count("*")),
        [(1, -(2**31), 1), (1, -1, 3), (1, 3, 1), (1, 2**31 - 1, 1), (2, 2, 1)],
    )


def test_merge_intervals_handles_nested_intervals(spark):
    intervals = [
        (1, 1, 20),
        (1, 3, 4),
        (1, 10, 11),
        (1, 21, 21),
        (1, 23, 23),
        (1, 23, 23),
    ]
    df = spark.createDataFrame(intervals, "team int, low int, high int")
    merged_df = merge_intervals(df, ["team"], "low", "high", F.lit(1), F.count("*"))
    assert_rows_equal(merged_df, [(1, 1, 21, 4), (1, 23, 23, 2)])


def test_connected_components_of_long_chains(spark):
    edges_df = spark.range(400).filter("id != 199").selectExpr("id AS a", "id + 1 AS b")
    by_component = connected_components(edges_df).groupBy("component")
    component_stats_df = by_component.agg(
        F.min("node"), F.max("node"), F.count("*")
    ).drop("component")
    assert_rows_equal(component_stats_df, [(0, 199, 200), (200, 400, 201)])


@pytest.mark.parametrize(
    "targets",
    [
        [(node + 1) % 25 if node < 25 else 0 for node in range(200)],
        [None, *(node // 3 for node in range(30_000))],
    ],
    ids=["a cycle fed by a hub", "a deep tree on which extrapolation stalls"],
)
def test_fixed_point(spark, targets):
    edges = [
        (node, target, 0.75)
        for node, target in enumerate(targets)
        if target is not None
    ]
    sources, destinations, weights = map(np.array, zip(*edges, strict=True))
    expected = constants = np.linspace(1, 2, len(targets))
    for _ in range(200):
        expected = constants + np.bincount(
            destinations, weights * expected[sources], len(targets)
        )
    solution_df = solve_fixed_point(
        constant_table(spark, list(enumerate(constants.tolist())), ["n", "constant"]),
        constant_table(spark, edges, ["n", "to_n", "weight"]),
        ["n"],
        tolerance=1e-7,
    )
    assert_rows_equal(solution_df, enumerate(expected.tolist()), tolerance=1e-7)
