"""Low-cost summaries of the full lap table: time quantiles, distinct drivers and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.entities import with_race_columns
from pitwall.operators.rows import all_not_null
from pitwall.specs import ENTRY_KEY

_PERCENTILES = (10, 50, 90, 99)
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 4_000
# Log2 of the number of HyperLogLog buckets; gives a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14


def estimate_lap_time_quantiles(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Estimate lap time quantiles per circuit and season. Each is an observed lap time."""
    laps = with_race_columns(
        lap_times.filter(F.col("milliseconds") > 0), races, "circuit_id", "year"
    )
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    summary = laps.groupBy("circuit_id", "year").agg(
        F.count("*").alias("lap_rows"),
        F.percentile_approx("milliseconds", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        f"p{p}_ms": F.col("quantiles")[index] for index, p in enumerate(_PERCENTILES)
    }
    return summary.withColumns(quantile_cols).drop("quantiles")


def build_driver_sketches(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Return the lap row count and a mergeable HyperLogLog driver sketch per circuit and season."""
    entry_lap_counts = (
        lap_times.filter(all_not_null(*ENTRY_KEY)).groupBy(*ENTRY_KEY).count()
    )
    return (
        with_race_columns(entry_lap_counts, races, "circuit_id", "year")
        .groupBy("circuit_id", "year")
        .agg(
            F.sum("count").alias("lap_rows"),
            F.hll_sketch_agg("driver_id", _SKETCH_SIZE_LOG2).alias("drivers"),
        )
    )


def estimate_distinct_drivers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct drivers per circuit and season, including all rollups."""
    grains = F.lit(["circuit_year", "circuit", "year", "all"])
    return (
        sketches.cube("circuit_id", "year")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("lap_rows").alias("lap_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("approx_drivers"),
        )
        .select("grain", "circuit_id", "year", "lap_rows", "approx_drivers")
    )


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str] = ENTRY_KEY, min_share: float = 0.005
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of each key column's non-null rows.

    All columns are counted in one scan. Laps are clustered by race, so map-side aggregation shrinks
    the shuffle enough that a sketch would save nothing. Despite its name, ``approx_rows`` is exact.
    """
    exploded_keys = F.posexplode(F.array(*key_cols)).alias("column_no", "key_value")
    key_counts = (
        df.select(exploded_keys)
        .filter(all_not_null("key_value"))
        .groupBy("column_no", "key_value")
        .agg(F.count("*").alias("approx_rows"))
    )
    column_totals = key_counts.groupBy("column_no").agg(
        F.sum("approx_rows").alias("total_rows")
    )
    # Safe to broadcast: one row per key column.
    return (
        key_counts.join(F.broadcast(column_totals), "column_no")
        .filter(F.col("approx_rows") / F.col("total_rows") >= min_share)
        .select(
            F.get(F.lit(list(key_cols)), "column_no").alias("key_column"),
            "key_value",
            "approx_rows",
            "total_rows",
        )
    )
