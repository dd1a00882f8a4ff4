"""All-time fastest laps and lap record history per circuit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.entities import filter_valid_laps, with_race_columns
from pitwall.specs import ENTRY_KEY

# Ties on lap time are broken by the earlier race, then the earlier lap.
_FASTEST_LAP_ORDER = ("milliseconds", "race_id", "lap", "driver_id")


def _get_best_laps(lap_times: DataFrame) -> DataFrame:
    """Return each entry's fastest lap.

    Packing the time and lap number into a long instead of a struct avoids sorting all laps.
    """
    sort_key = F.shiftleft(F.col("milliseconds").cast("long"), 32) + F.col("lap")
    return (
        filter_valid_laps(lap_times)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.min("milliseconds").alias("milliseconds"),
            F.min_by("lap", sort_key).alias("lap"),
        )
    )


def _get_fastest_lap_per_group(laps: DataFrame, *group_cols: str) -> DataFrame:
    order_cols = [name for name in _FASTEST_LAP_ORDER if name not in group_cols]
    return (
        laps.groupBy(*group_cols)
        .agg(F.min(F.struct(*order_cols)).alias("best"))
        .select(*group_cols, "best.*")
    )


def rank_fastest_drivers(
    lap_times: DataFrame, races: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` drivers at each circuit, ranked by their fastest lap.

    Spark applies the top-N limit within each partition before shuffling by circuit.
    """
    best_laps = with_race_columns(_get_best_laps(lap_times), races, "circuit_id")
    rank_window = Window.partitionBy("circuit_id").orderBy(*_FASTEST_LAP_ORDER)
    top_drivers = (
        _get_fastest_lap_per_group(best_laps, "circuit_id", "driver_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    gap = F.col("milliseconds") - F.min("milliseconds").over(rank_window)
    return top_drivers.select(
        "circuit_id",
        "place",
        "driver_id",
        "race_id",
        "lap",
        "milliseconds",
        gap.alias("gap_ms"),
    )


def compute_record_history(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Return each lap that set a circuit record, with its margin and the days the record stood."""
    best_laps = with_race_columns(
        _get_best_laps(lap_times), races, "circuit_id", "race_date"
    )
    circuit_window = Window.partitionBy("circuit_id").orderBy("race_date")
    previous_record = F.min("milliseconds").over(
        circuit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    improvement = F.col("improvement_ms")
    return (
        _get_fastest_lap_per_group(best_laps, "circuit_id", "race_date")
        .withColumn("improvement_ms", previous_record - F.col("milliseconds"))
        .filter(improvement.isNull() | (improvement > 0))
        .select(
            "circuit_id",
            "race_date",
            *ENTRY_KEY,
            "lap",
            "milliseconds",
            improvement,
            F.datediff(F.lead("race_date").over(circuit_window), "race_date").alias(
                "days_stood"
            ),
        )
    )
