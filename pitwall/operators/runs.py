"""Gaps-and-islands operators for consecutive numbers and nearby intervals.

Both use a window per group. Callers first reduce each group to one row per lap number or time slot,
so group size is bounded by race length rather than data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RUN_COLUMN = "_run"


def aggregate_consecutive_runs(
    df: DataFrame, group_by: Sequence[str], sequence_col: str, *aggs: Column
) -> DataFrame:
    """Aggregate each maximal run of consecutive ``sequence_col`` values (must be unique per group)."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_by).orderBy(sequence_col)
    )
    runs_df = df.withColumn(_RUN_COLUMN, F.col(sequence_col).cast("long") - row_number)
    return runs_df.groupBy(*group_by, _RUN_COLUMN).agg(*aggs).drop(_RUN_COLUMN)


def merge_intervals(
    df: DataFrame,
    group_by: Sequence[str],
    start: str,
    end: str,
    max_gap: Column,
    *aggs: Column,
) -> DataFrame:
    """Merge intervals within each group that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*group_by).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = df.withColumn(
        "_opens", F.col(start) > F.try_add(prev_max_end, max_gap)
    )
    runs_df = flagged_df.withColumn(_RUN_COLUMN, F.count_if("_opens").over(window))
    merged_df = runs_df.groupBy(*group_by, _RUN_COLUMN).agg(
        F.min(start).alias(start), F.max(end).alias(end), *aggs
    )
    return merged_df.drop(_RUN_COLUMN)
