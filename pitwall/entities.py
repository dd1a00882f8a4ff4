"""Deduplicated views of entries, laps and pit stops, with incomplete rows resolved.

The stored tables are typed but never validated, so keys can be duplicated and any value can be
null. Reports build on these views to share one definition of an entry, lap or stop. Every view
aggregates on the full key first, so partial aggregation merges duplicates before a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.operators.joins import join_skewed
from pitwall.operators.partitions import repartition_by_key
from pitwall.operators.rows import all_not_null, min_per_key, union_all
from pitwall.specs import ENTRY_KEY, LAP_KEY

# With many more aggregates than this, Spark's generated code grows too large to be compiled well.
_VALUES_PER_BLOCK = 9
# Marks a stop with no duration. It exceeds any real duration, so min() prefers a timed duplicate.
_UNTIMED_SENTINEL = 2**31

# Repartitions a DataFrame so that all rows of an entry are in the same partition.
Partitioner = Callable[[DataFrame], DataFrame]


def deduplicate_entries(results: DataFrame, *columns: str) -> DataFrame:
    """Return one row per driver and race, with the minimum non-null value of each of ``columns``."""
    return min_per_key(results, ENTRY_KEY, *columns)


def with_race_columns(
    df: DataFrame, races: DataFrame, *columns: str, required: bool = True
) -> DataFrame:
    """Join each race's minimum non-null ``columns``. If ``required``, drop rows missing any."""
    per_race = min_per_key(races, ["race_id"], *columns)
    if required:
        return join_skewed(df, per_race.filter(all_not_null(*columns)), ["race_id"])
    return join_skewed(df, per_race, ["race_id"], "left")


def filter_valid_laps(lap_times: DataFrame) -> DataFrame:
    """Keep rows with a complete key and a positive lap time. Duplicates may remain."""
    return lap_times.filter(all_not_null(*LAP_KEY) & (F.col("milliseconds") > 0))


def aggregate_min_per_lap(
    df: DataFrame, *columns: str, place: Partitioner | None = None
) -> DataFrame:
    """Return the per-lap minimum of each of ``columns``, partitioned by entry. Drop all-null laps.

    This takes two shuffles: one to deduplicate laps and one to repartition by entry. Consecutive
    laps are packed into small blocks for both, so far fewer rows are shuffled. The blocks are many
    times larger once exploded, so the row count is used to choose the number of partitions.

    If entries are known to be small, duplicates included, pass a partitioner as ``place``.
    That is then the only shuffle.
    """
    block_size = _VALUES_PER_BLOCK // len(columns)
    slot = F.pmod("lap", F.lit(block_size))
    keyed = df.filter(all_not_null(*LAP_KEY))
    slotted = (place(keyed) if place else keyed).withColumns(
        {"slot": slot, "first_lap": lap_offset(0) - slot}
    )
    min_per_slot = (
        F.struct(
            *(
                F.expr(f"min(if(slot = {index}, {name}, NULL)) AS {name}")
                for name in columns
            )
        )
        for index in range(block_size)
    )
    blocks = slotted.groupBy(*ENTRY_KEY, "first_lap").agg(
        F.array(*min_per_slot).alias("block")
    )
    partitioned = (
        blocks if place else repartition_by_key(blocks, ENTRY_KEY, slotted.count())
    )
    return (
        partitioned.select(
            *ENTRY_KEY, "first_lap", F.posexplode("block").alias("slot", "values")
        )
        .selectExpr(*ENTRY_KEY, "int(first_lap + slot) AS lap", "values.*")
        .filter(F.coalesce(*columns).isNotNull())
    )


def timed_laps(lap_times: DataFrame) -> DataFrame:
    """Return one row per lap, with its minimum positive ``milliseconds``."""
    return aggregate_min_per_lap(filter_valid_laps(lap_times), "milliseconds")


def entry_lap_window() -> WindowSpec:
    """Return a per-entry window ordered by lap. After deduplication, race distance bounds its size."""
    return Window.partitionBy(*ENTRY_KEY).orderBy("lap")


def lap_offset(offset: int) -> Column:
    """Return the lap number plus ``offset`` as a long, so an invalid lap number cannot overflow."""
    return F.col("lap").cast("long") + offset


def adjacent_lap_value(value: Column | str, offset: int) -> Column:
    """Return ``value`` on the entry's previous (-1) or next (1) lap, or null if that lap is missing."""
    is_adjacent = F.lead("lap", offset).over(entry_lap_window()) == lap_offset(offset)
    return F.when(is_adjacent, F.lead(value, offset).over(entry_lap_window()))


def elapsed_ms() -> Column:
    """Return the entry's cumulative time from lap 1 through this lap, or null if any is missing."""
    lap_ms = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    window = entry_lap_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.when(
        F.count(lap_ms).over(window) == F.col("lap"), F.sum(lap_ms).over(window)
    )


def build_lap_timeline(
    lap_times: DataFrame,
    pit_stops: DataFrame,
    *columns: str,
    place: Partitioner | None = None,
) -> DataFrame:
    """Return one row per lap with a time or a pit stop; ``milliseconds`` is null for untimed laps.

    Alongside the lap's ``columns``, the result has ``is_pit_lap``, ``stop_ms``, the 1-based
    ``stint``, the ``last_stop_lap`` before this lap, ``laps_since_stop`` and ``is_out_lap``. Stops
    are unioned with laps to avoid an as-of join. For ``place``, see :func:`aggregate_min_per_lap`.
    """
    time = F.col("milliseconds")
    stop_ms = F.col("stop_ms")
    stops = pit_stops.select(
        *LAP_KEY, F.when(time > 0, time).otherwise(_UNTIMED_SENTINEL).alias("stop_ms")
    )
    unioned = union_all([filter_valid_laps(lap_times), stops])
    merged = aggregate_min_per_lap(
        unioned, "milliseconds", "stop_ms", *columns, place=place
    ).withColumns(
        {
            "is_pit_lap": stop_ms.isNotNull(),
            "stop_ms": F.when(stop_ms < _UNTIMED_SENTINEL, stop_ms),
        }
    )

    preceding_window = entry_lap_window().rowsBetween(Window.unboundedPreceding, -1)
    stop_lap = F.when(F.col("is_pit_lap"), F.col("lap"))
    laps_since_stop = lap_offset(0) - F.col("last_stop_lap")
    return merged.withColumns(
        {
            "stint": (F.count(stop_lap).over(preceding_window) + 1).cast("int"),
            "last_stop_lap": F.max(stop_lap).over(preceding_window),
        }
    ).withColumns(
        {
            "laps_since_stop": F.coalesce(laps_since_stop, F.col("lap")).try_cast(
                "int"
            ),
            "is_out_lap": laps_since_stop.eqNullSafe(1),
        }
    )
