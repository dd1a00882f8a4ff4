"""Live race tables: the leaderboard, best-lap alerts and enriched laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.joins import join_skewed, filter_by_keys
from pitwall.operators.ordered import count_before, min_before, with_running_aggregates
from pitwall.operators.rows import min_per_key
from pitwall.sources.lake import Tables
from pitwall.sources.versioned import KeyedTable
from pitwall.specs import ENTRY_KEY, LAP_KEY
from pitwall.streaming.deliveries import STREAM_ORDER
from pitwall.streaming.live_table import LiveTable

_LATEST_LAP_SCHEMA = (
    "race_id bigint, driver_id bigint, lap int, position int, milliseconds int, "
    "delivery_id bigint, record_index int"
)


class Leaderboard(LiveTable):
    """Driver rankings per race, ordered by last lap and position, with corrections applied.

    A correction can invalidate a best lap, so the latest record of every lap is also stored.
    A single lap can change every other driver's rank, so ranks are computed at read time and each
    micro-batch writes only the drivers it contains.
    """

    SCHEMA = (
        "race_id bigint, driver_id bigint, last_lap int, position int, laps_seen bigint, "
        "best_ms int, total_ms bigint"
    )
    KEY = ENTRY_KEY

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.laps = KeyedTable(spark, f"{location}/laps", _LATEST_LAP_SCHEMA, LAP_KEY)

    def prepare(self, laps_df: DataFrame) -> DataFrame:
        return laps_df.select(*self.laps.schema.names)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.laps.upsert(batch_id, batch_df, STREAM_ORDER)
        updated_keys_df = batch_df.select(*ENTRY_KEY).distinct()
        valid_lap_ms = F.when(F.col("milliseconds") > 0, F.col("milliseconds"))
        driver_stats_df = (
            self.laps.lookup(updated_keys_df, before=batch_id + 1)
            .groupBy(*ENTRY_KEY)
            .agg(
                F.max("lap").alias("last_lap"),
                F.max_by("position", "lap").alias("position"),
                F.count("*").alias("laps_seen"),
                F.min(valid_lap_ms).alias("best_ms"),
                F.sum(valid_lap_ms).alias("total_ms"),
            )
        )
        self.table.commit(batch_id, driver_stats_df)

    def read(self) -> DataFrame:
        stats_df = self.table.read()
        order_by = [
            -F.col("last_lap"),
            F.col("position").isNull(),
            "position",
            "driver_id",
        ]
        ranked_df = with_running_aggregates(
            stats_df, ["race_id"], order_by, {"ahead": count_before()}, census=stats_df
        )
        rank = (F.col("ahead") + 1).cast("int").alias("board_place")
        return ranked_df.select(*ENTRY_KEY, rank, *stats_df.drop(*ENTRY_KEY).columns)


class PersonalBests(LiveTable):
    """Alerts for lap records that are faster than all earlier ones for the same race and driver.

    The alerts are the only state needed: a record that raised no alert cannot affect whether
    another one does. Race-wide bests are also stored in a separate table, so a micro-batch never
    reads other drivers' alerts. In-order deliveries only append alerts. An out-of-order delivery
    revises them to match the result of in-order processing.
    """

    SCHEMA = (
        "delivery_id bigint, record_index int, race_id bigint, driver_id bigint, lap int, "
        "milliseconds int, previous_best_ms int"
    )
    KEY = ENTRY_KEY

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.race_bests = KeyedTable(
            spark, f"{location}/race_bests", self.SCHEMA, ["race_id"]
        )

    def prepare(self, laps_df: DataFrame) -> DataFrame:
        return laps_df.filter(F.col("milliseconds") > 0).select(
            *STREAM_ORDER, *LAP_KEY, "milliseconds"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        lap_ms = F.col("milliseconds")
        aggregates = {"previous_best_ms": min_before(lap_ms)}
        is_faster = F.coalesce(lap_ms < F.col("previous_best_ms"), F.lit(True))
        for table in (self.race_bests, self.table):
            existing_df = table.lookup(batch_df.select(*table.key), before=batch_id)
            records_df = batch_df.unionByName(existing_df.select(*batch_df.columns))
            running_best_df = with_running_aggregates(
                records_df, table.key, STREAM_ORDER, aggregates, census=records_df
            )
            table.commit(batch_id, running_best_df.filter(is_faster))

    def read(self) -> DataFrame:
        version = self.table.next_version
        join_keys = [*STREAM_ORDER, *LAP_KEY, "milliseconds"]
        race_bests_df = self.race_bests.read(version).select(
            *join_keys, F.lit(True).alias("is_race_best")
        )
        return (
            self.table.read(version)
            .join(race_bests_df, join_keys, "left")
            .fillna(False, "is_race_best")
        )


class EnrichedLaps(LiveTable):
    """The latest record per lap, joined to season, circuit, surname and team from lookup tables.

    With a ``Lake``, the lookup tables are re-read for each micro-batch, so reloads take effect.
    """

    SCHEMA = f"{_LATEST_LAP_SCHEMA}, year int, circuit_id bigint, surname string, constructor_id bigint"
    KEY = LAP_KEY

    # (lookup table, join keys, columns to add)
    _LOOKUPS = (
        ("races", ("race_id",), ("year", "circuit_id")),
        ("drivers", ("driver_id",), ("surname",)),
        ("results", ENTRY_KEY, ("constructor_id",)),
    )

    def __init__(self, spark: SparkSession, location: str, tables: Tables) -> None:
        super().__init__(spark, location)
        self.tables = tables

    def prepare(self, laps_df: DataFrame) -> DataFrame:
        return laps_df.select(*LAP_KEY, "position", "milliseconds", *STREAM_ORDER)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = batch_df
        for table_name, join_keys, columns in self._LOOKUPS:
            lookup_df = filter_by_keys(
                self.tables[table_name], batch_df.select(*join_keys)
            )
            enriched_df = join_skewed(
                enriched_df,
                min_per_key(lookup_df, join_keys, *columns),
                join_keys,
                "left",
            )
        self.table.upsert(batch_id, enriched_df, STREAM_ORDER)

    def read(self) -> DataFrame:
        return super().read().drop(*STREAM_ORDER)
