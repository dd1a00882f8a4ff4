"""Running totals, ranks and medians within groups of any size.

A window or an exact percentile sends each group to a single task, so these operators count the
groups first. Normal-sized groups use that direct strategy. Groups larger than
``spark.pitwall.maxGroupRows`` are range-partitioned, aggregated per range, and combined with the
aggregates of the preceding ranges. Both strategies return the same rows. The row count also
determines the number of partitions used for sorting.

Every operator takes an optional ``census``: a DataFrame that is cheap to scan and has at least as
many rows in each group as the input, typically the stored table that the input derives from.
Its counts are cached per grouping and shared across operators. If it is omitted, the input is
materialized and counted instead. Group columns must not be null, and all orderings are ascending.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.functions.expressions import median_of_sorted, collect_sorted
from pitwall.operators.joins import join_skewed
from pitwall.operators.partitions import repartition_by_key, get_partition_count
from pitwall.scratch import materialize

MAX_GROUP_ROWS = "spark.pitwall.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Above this many oversized keys, skip the isin filter and range-partition all groups.
_MAX_LISTED_KEYS = 1_000
_RANGE_COLUMN = "_range"

# A strategy takes the rows routed to it and an upper bound on their count.
Strategy = Callable[[DataFrame, int], DataFrame]
Ordering = Sequence[Column | str]


class _GroupStats(NamedTuple):
    """Total row count and the leading keys of oversized groups (truncated if too many)."""

    row_count: int
    oversized_keys: list


_group_stats_cache: WeakKeyDictionary[DataFrame, dict[tuple, _GroupStats]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows; 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def min_before(value: Column) -> RunningAggregate:
    """Take the minimum of ``value`` over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.min, F.least)


def row_before(order_by: Sequence[str], *columns: str) -> RunningAggregate:
    """Get the previous row's ``order_by`` and ``columns`` as a struct; null for the first row."""
    return RunningAggregate(F.struct(*order_by, *columns), F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    aggs: Mapping[str, RunningAggregate],
    census: DataFrame | None = None,
    placed: bool = False,
) -> DataFrame:
    """Add each of ``aggs`` over the group's preceding rows. ``order_by`` must have no ties.

    Set ``placed`` if each group is already in a single partition, to skip the count and shuffle.
    """

    def apply_window(subset_df: DataFrame) -> DataFrame:
        window = _preceding_rows_window(group_by, order_by)
        return subset_df.withColumns(
            {
                name: agg.combine(agg.aggregate(agg.value).over(window), F.lit(None))
                for name, agg in aggs.items()
            }
        )

    def run_direct(subset_df: DataFrame, row_count: int) -> DataFrame:
        return apply_window(repartition_by_key(subset_df, group_by, row_count))

    def run_by_range(subset_df: DataFrame, row_count: int) -> DataFrame:
        return _with_running_by_range(subset_df, group_by, order_by, aggs, row_count)

    return (
        apply_window(df)
        if placed
        else _route_by_group_size(df, group_by, run_direct, run_by_range, census)
    )


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    name: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based rank within its group. Ties share a rank and leave gaps."""

    def run_direct(subset_df: DataFrame, row_count: int) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*group_by).orderBy(*order_by))
        return repartition_by_key(subset_df, group_by, row_count).withColumn(name, rank)

    def run_by_range(subset_df: DataFrame, row_count: int) -> DataFrame:
        scored_df = subset_df.withColumn("_score", F.struct(*order_by))
        ranks_df = _value_counts(scored_df, group_by, "_score", row_count).select(
            *group_by, "_score", (F.col("_below") + 1).cast("int").alias(name)
        )
        return join_skewed(scored_df, ranks_df, [*group_by, "_score"]).select(
            *subset_df.columns, name
        )

    return _route_by_group_size(df, group_by, run_direct, run_by_range, census)


def medians(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    name: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with the exact median of ``value_col``, which must not be null."""

    def run_direct(subset_df: DataFrame, _row_count: int) -> DataFrame:
        return subset_df.groupBy(*group_by).agg(
            median_of_sorted(collect_sorted(value_col)).alias(name)
        )

    def run_by_range(subset_df: DataFrame, row_count: int) -> DataFrame:
        counts_df = _value_counts(subset_df, group_by, value_col, row_count)
        sizes_df = counts_df.groupBy(*group_by).agg(F.sum("_rows").alias("_size"))
        count_below = F.col("_below")
        cumulative_count = F.col("_below") + F.col("_rows")
        # The midpoint falls within one value's rows, or on the boundary between two values.
        middle_df = join_skewed(counts_df, sizes_df, group_by).filter(
            F.col("_size").between(2 * count_below, 2 * cumulative_count)
        )
        return middle_df.groupBy(*group_by).agg(F.avg(value_col).alias(name))

    return _route_by_group_size(
        df.select(*group_by, value_col), group_by, run_direct, run_by_range, census
    )


def with_median(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    name: str,
    min_values: int = 1,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the exact median of the group's non-null values, or null if fewer than ``min_values``.

    Rows are counted and partitioned by the first group column only. Adjacent rows with the same key
    therefore stay adjacent in the shuffle, which compresses much better than scattering them.
    """
    partition_cols = group_by[:1]

    def run_direct(subset_df: DataFrame, row_count: int) -> DataFrame:
        window = Window.partitionBy(*group_by)
        median = F.when(
            F.count(value).over(window) >= min_values, F.median(value).over(window)
        )
        return repartition_by_key(subset_df, partition_cols, row_count).withColumn(
            name, median
        )

    def run_by_range(subset_df: DataFrame, _row_count: int) -> DataFrame:
        subset_df = materialize(subset_df, "groups")
        values_df = subset_df.select(*group_by, value.alias("_value")).filter(
            F.isnotnull("_value")
        )
        eligible_df = (
            values_df.groupBy(*group_by).count().filter(F.col("count") >= min_values)
        )
        medians_df = medians(values_df, group_by, "_value", name, census=subset_df)
        medians_df = materialize(
            medians_df.join(eligible_df, list(group_by), "left_semi"), "medians"
        )
        return join_skewed(subset_df, medians_df, group_by, "left").select(
            *subset_df.columns, name
        )

    return _route_by_group_size(df, partition_cols, run_direct, run_by_range, census)


def find_oversized_groups(
    census: DataFrame, group_key: Column
) -> tuple[Column | None, int]:
    """Return a predicate matching oversized groups (None if there are none) and the total row count.

    Intended for jobs that implement their own skew handling. If there are too many oversized groups
    to list, the predicate matches every row.
    """
    row_count, oversized_keys = _get_group_stats(
        census.select(group_key.alias("_group")), ["_group"]
    )
    if len(oversized_keys) > _MAX_LISTED_KEYS:
        return F.lit(True), row_count
    return group_key.isin(oversized_keys) if oversized_keys else None, row_count


def _preceding_rows_window(group_by: Sequence[str], order_by: Ordering) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _route_by_group_size(
    df: DataFrame,
    group_by: Sequence[str],
    run_direct: Strategy,
    run_by_range: Strategy,
    census: DataFrame | None,
) -> DataFrame:
    """Route rows by filtering on the first group column, which Catalyst pushes down to the scans."""
    if census is None:
        df = census = materialize(df, "groups")
    row_count, oversized_keys = _get_group_stats(census, group_by)
    if not oversized_keys:
        return run_direct(df, row_count)
    if len(oversized_keys) > _MAX_LISTED_KEYS:
        return run_by_range(df, row_count)
    is_oversized = F.col(group_by[0]).isin(oversized_keys)
    direct_df = run_direct(df.filter(~is_oversized), row_count)
    return direct_df.unionByName(run_by_range(df.filter(is_oversized), row_count))


def _get_group_stats(census: DataFrame, group_by: Sequence[str]) -> _GroupStats:
    max_rows = int(
        census.sparkSession.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS))
    )
    cache = _group_stats_cache.setdefault(census, {})
    cache_key = (max_rows, *group_by)
    if cache_key not in cache:
        first_col = F.col(group_by[0])
        sizes_df = census.filter(first_col.isNotNull()).groupBy(*group_by).count()
        # All normal-sized groups are aggregated into one extra row with a null key.
        counts_df = sizes_df.groupBy(F.when(F.col("count") > max_rows, first_col)).agg(
            F.sum("count")
        )
        key_counts = counts_df.take(_MAX_LISTED_KEYS + 2)
        oversized_keys = [key for key, _ in key_counts if key is not None]
        is_complete = len(oversized_keys) <= _MAX_LISTED_KEYS
        row_count = (
            sum(size for _, size in key_counts) if is_complete else census.count()
        )
        cache[cache_key] = _GroupStats(row_count, oversized_keys)
    return cache[cache_key]


def _with_running_by_range(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    aggs: Mapping[str, RunningAggregate],
    row_count: int,
) -> DataFrame:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, get_partition_count(spark, row_count))
    # Range boundaries are nondeterministic across evaluations, so materialize the partition IDs.
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *group_by, *order_by).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        ),
        "ranges",
    )
    partial_aggs_df = partitioned_df.groupBy(*group_by, _RANGE_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    preceding_ranges = _preceding_rows_window(group_by, [_RANGE_COLUMN])
    offsets_df = (
        partial_aggs_df.withColumns(
            {
                name: agg.aggregate(F.col(name)).over(preceding_ranges)
                for name, agg in aggs.items()
            }
        )
        .withColumn("_continued", F.count("*").over(preceding_ranges) > 0)
        .filter("_continued")
        .select(*group_by, _RANGE_COLUMN, F.struct(*aggs).alias("_carried"))
    )
    # Only a range's first group can continue from a preceding range, so the broadcast has at most
    # one row per partition.
    joined_df = partitioned_df.join(
        F.broadcast(offsets_df), [*group_by, _RANGE_COLUMN], "left"
    )
    preceding_rows = _preceding_rows_window([*group_by, _RANGE_COLUMN], order_by)
    return joined_df.repartitionById(num_partitions, _RANGE_COLUMN).select(
        *df.columns,
        *(
            agg.combine(
                agg.aggregate(agg.value).over(preceding_rows), F.col("_carried")[name]
            ).alias(name)
            for name, agg in aggs.items()
        ),
    )


def _value_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str, row_count: int
) -> DataFrame:
    """Count each group's rows equal to (``_rows``) and less than (``_below``) each distinct value."""
    counts_df = df.groupBy(*group_by, value_col).agg(F.count("*").alias("_rows"))
    aggs = {"_below": sum_before(F.col("_rows"))}
    return _with_running_by_range(counts_df, group_by, [value_col], aggs, row_count)
