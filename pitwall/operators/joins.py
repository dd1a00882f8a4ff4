"""Skew-tolerant joins, and key filtering with predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"
_MAX_RANGES, _MAX_LISTED_KEYS = 64, 1_000


def join_skewed(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, which may be skewed on the join key, with ``other``.

    Spark broadcasts ``other`` if it is small enough. Otherwise, adaptive query execution (AQE)
    splits skewed partitions, but only if both inputs come directly from a shuffle and nothing
    downstream reuses the join's partitioning. An aggregation on the key before or after the join
    breaks these conditions. Adding the key's hash to the join key gives the join its own
    partitioning, so AQE can always split it, and does not replicate any rows.
    """
    key_hash = F.xxhash64(*_cast_to_common_types(df, other, key_cols))
    left = df.withColumn(_KEY_HASH, key_hash)
    right = other.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [*key_cols, _KEY_HASH], how).drop(_KEY_HASH)


def join_lookup(df: DataFrame, lookup: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Inner equi-join ``df`` with a narrow, much smaller lookup table, avoiding a sort.

    If ``lookup`` is too large to broadcast, Spark uses a sort-merge join, where one task buffers
    all rows of a hot key. A shuffle hash join streams those rows, and each task holds only its
    partition of ``lookup``. The hint also prevents a broadcast, so it is applied only when Spark
    plans a sort-merge join.
    """
    joined = df.join(lookup, list(key_cols))
    plan = (
        joined.sparkSession.sql("EXPLAIN SELECT * FROM {joined}", joined=joined)
        .first()
        .plan
    )
    return (
        df.join(lookup.hint("shuffle_hash"), list(key_cols))
        if "SortMergeJoin" in plan
        else joined
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large stored table to the rows that match on every column of ``keys``.

    The keys are summarised as a bounded number of range predicates and pushed down to the scan. If
    the table is sorted by the keys, the scan skips files, row groups and pages outside the ranges.
    """
    candidates = df.filter(_any_of(_build_range_predicates(keys)))
    return join_skewed(candidates, keys.distinct(), keys.columns, "left_semi").select(
        *df.columns
    )


def _cast_to_common_types(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> list[Column]:
    """Cast the join keys to common types, since an int and a bigint hash differently."""
    left_keys = left.select(*key_cols)
    right_keys = right.select(*key_cols)
    if left_keys.dtypes == right_keys.dtypes:
        return [F.col(name) for name in key_cols]
    return [
        F.col(field.name).cast(field.dataType)
        for field in left_keys.union(right_keys).schema
    ]


def _build_range_predicates(keys: DataFrame) -> list[Column]:
    """Build a second-column range per first-column value, or first-column ranges if too many."""
    first_col, second_col = (F.col(name) for name in (keys.columns * 2)[:2])
    non_null_keys = keys.filter(first_col.isNotNull() & second_col.isNotNull())
    bounds_df = non_null_keys.groupBy(first_col).agg(
        F.min(second_col), F.max(second_col)
    )
    bounds = bounds_df.orderBy(first_col).take(_MAX_LISTED_KEYS + 1)
    if len(bounds) <= _MAX_RANGES:
        return [
            (first_col == value) & second_col.between(low, high)
            for value, low, high in bounds
        ]
    if len(bounds) <= _MAX_LISTED_KEYS:
        split_indices = (len(bounds) * i // _MAX_RANGES for i in range(_MAX_RANGES + 1))
        return [
            first_col.between(bounds[start][0], bounds[end - 1][0])
            for start, end in pairwise(split_indices)
        ]
    partitioned = bounds_df.repartitionByRange(_MAX_RANGES, first_col).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges = (
        partitioned.groupBy("_range").agg(F.min(first_col), F.max(first_col)).collect()
    )
    return [first_col.between(low, high) for _, low, high in ranges]


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])
