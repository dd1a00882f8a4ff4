"""Enforce key uniqueness and referential integrity when publishing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.concurrency import run_for_each
from pitwall.operators.joins import join_skewed
from pitwall.operators.ordered import find_oversized_groups
from pitwall.operators.partitions import repartition_by_key
from pitwall.operators.rows import all_not_null, repeat_rows, union_all
from pitwall.quality.tables import FOREIGN_KEYS, NATURAL_KEYS, PARENT_TABLES
from pitwall.scratch import materialize, scratch_scope
from pitwall.sources.lake import Lake, Tables

QUARANTINE_REASONS = ("null_key", "orphan", "copy", "conflict")

# Each table references only tables in earlier levels.
_DEPENDENCY_LEVELS = (
    ("circuits", "constructors", "drivers"),
    ("races",),
    ("lap_times", "results", "qualifying", "pit_stops"),
)


def enforce_keys(tables: Tables, published: Lake, quarantine: Lake) -> DataFrame:
    """Overwrite all eight tables: valid rows go to ``published``, the rest to ``quarantine``.

    Quarantined rows keep all columns and gain ``table_name`` and the first applicable ``reason``:
    ``null_key``, ``orphan`` (parent not published), ``copy`` (exact duplicate) or ``conflict``
    (another row with the same key has fewer nulls or, on a tie, sorts first).
    Returns per-table row counts for each outcome, computed from the written tables.
    """

    def publish_table(table_name: str) -> DataFrame:
        df = tables[table_name]
        violation = F.col("_fault")
        parents = {
            column: published[PARENT_TABLES[column]]
            for column in FOREIGN_KEYS.get(table_name, ())
        }
        with scratch_scope():
            validated = _validate_rows(df, NATURAL_KEYS[table_name][-1], parents)
            valid = published.replace(
                table_name, validated.filter(violation.isNull()).select(*df.columns)
            )
            duplicate_reason = F.when(
                violation.isin("null_key", "orphan"), violation
            ).otherwise("copy")
            collapsed = validated.filter(F.col("_rows") > 1)
            duplicates = repeat_rows(collapsed, F.col("_rows") - 1).withColumn(
                "_fault", duplicate_reason
            )
            rejected = validated.filter(violation.isNotNull()).unionByName(duplicates)
            rejected = rejected.select(
                *df.columns,
                F.lit(table_name).alias("table_name"),
                violation.alias("reason"),
            )
            return _build_summary(
                table_name, valid, quarantine.replace(table_name, rejected)
            )

    reports = [
        run_for_each(published.spark, table_names, publish_table)
        for table_names in _DEPENDENCY_LEVELS
    ]
    return union_all(
        report for level_reports in reports for report in level_reports.values()
    )


def _validate_rows(df: DataFrame, key: tuple[str, ...], parents: Tables) -> DataFrame:
    """Return rows with ``_fault`` (null if valid) and ``_rows`` (identical rows represented)."""
    flagged = _flag_key_violations(df, key, parents)
    # Co-locate each entry's laps and pit stops, which compress much better together.
    partition_key = key[:2]
    is_oversized, row_count = find_oversized_groups(df, F.xxhash64(*partition_key))
    non_skewed = flagged if is_oversized is None else flagged.filter(~is_oversized)
    validated = _flag_duplicates_by_sort(
        repartition_by_key(non_skewed, partition_key, row_count), key, df.columns
    )
    if is_oversized is not None:
        skewed = _flag_duplicates_by_aggregation(
            flagged.filter(is_oversized), key, df.columns
        )
        validated = validated.unionByName(skewed)
    return materialize(validated, "versions")


def _flag_key_violations(
    df: DataFrame, key: tuple[str, ...], parents: Tables
) -> DataFrame:
    """Add a ``_fault`` column with the row-level violation, if any: ``null_key`` or ``orphan``.

    Joins against the orphan IDs because, unlike the parent tables, they are usually small enough
    to broadcast. This avoids shuffling and sorting the table once per foreign key.
    """
    joined = df
    violation = F.when(~all_not_null(*key), "null_key")
    for column, orphan_ids in _find_orphan_ids(df, parents).items():
        joined = join_skewed(
            joined,
            orphan_ids.withColumn(f"_lacks_{column}", F.lit(True)),
            [column],
            "left",
        )
        violation = violation.when(F.col(f"_lacks_{column}"), "orphan")
    return joined.select(*df.columns, violation.alias("_fault"))


def _find_orphan_ids(df: DataFrame, parents: Tables) -> Tables:
    """Find the distinct IDs missing from each foreign key's parent table, in a single scan."""
    if not parents:
        return {}
    referenced_ids = (
        df.unpivot([], list(parents), "column", "id")
        .filter(all_not_null("id"))
        .distinct()
    )
    parent_ids = union_all(
        parents[column].unpivot([], column, "column", "id") for column in parents
    )
    orphan_ids = materialize(
        referenced_ids.join(parent_ids, ["column", "id"], "left_anti"), "dangling"
    )
    return {
        column: orphan_ids.filter(F.col("column") == column).select(
            F.col("id").alias(column)
        )
        for column in parents
    }


def _dedup_order(columns: list[str]) -> list[Column | str]:
    """Return the sort order within a key: null count, then values. The first row is kept."""
    return [sum(F.isnull(name).cast("int") for name in columns), *columns]


def _flag_duplicates_by_sort(
    df: DataFrame, key: tuple[str, ...], columns: list[str]
) -> DataFrame:
    """Flag duplicates and conflicts with a single sort, for keys whose rows fit in one task."""
    non_key_columns = [name for name in columns if name not in key]
    window = Window.partitionBy(*key, "_fault").orderBy(*_dedup_order(non_key_columns))
    ranked = df.withColumns(
        {"_row": F.row_number().over(window), "_rank": F.rank().over(window)}
    )
    # Only exact duplicates share a rank.
    violation = F.when(F.col("_row") > F.col("_rank"), "copy").when(
        F.col("_rank") > 1, "conflict"
    )
    return ranked.select(
        *columns,
        F.coalesce("_fault", violation).alias("_fault"),
        F.lit(1).cast("long").alias("_rows"),
    )


def _flag_duplicates_by_aggregation(
    df: DataFrame, key: tuple[str, ...], columns: list[str]
) -> DataFrame:
    """Count duplicates and flag conflicts without shuffling all rows of a key to one task."""
    # Grouping normalizes -0.0 to 0.0, so aggregate float columns to recover their original values.
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    group_columns = (
        F.col(name).alias(f"_{name}") if name in float_columns else name
        for name in df.columns
    )
    distinct_rows = df.groupBy(*group_columns).agg(
        F.count("*").alias("_rows"),
        *(F.min(name).alias(name) for name in float_columns),
    )
    distinct_rows = materialize(distinct_rows.select(*df.columns, "_rows"), "merged")

    sort_key = F.struct(*_dedup_order(columns))
    candidates = distinct_rows.filter(F.isnull("_fault"))
    conflicting_keys = candidates.groupBy(*key).count().filter("count > 1")
    conflicting_rows = join_skewed(candidates, conflicting_keys, key, "left_semi")
    min_sort_keys = conflicting_rows.groupBy(*key).agg(F.min(sort_key).alias("_best"))
    violation = F.when(sort_key > F.col("_best"), "conflict")
    joined = join_skewed(
        distinct_rows, materialize(min_sort_keys, "winners"), key, "left"
    )
    return joined.withColumn("_fault", F.coalesce("_fault", violation)).drop("_best")


def _build_summary(table_name: str, valid: DataFrame, rejected: DataFrame) -> DataFrame:
    null_count = sum(F.isnull(column).cast("int") for column in valid.columns)
    combined = union_all(
        [valid.select(null_count.alias("nulls")), rejected.select("reason")]
    )
    return combined.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("input_rows"),
        *(
            F.count_if(F.col("reason") == reason).alias(f"{reason}_rows")
            for reason in QUARANTINE_REASONS
        ),
        F.count("nulls").alias("kept_rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("kept_null_cells"),
    )
