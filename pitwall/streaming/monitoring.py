"""Live tables that monitor the lap stream: changes, missing laps, outages and traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.ordered import count_before, row_before, with_running_aggregates
from pitwall.operators.rows import union_all
from pitwall.operators.runs import merge_intervals
from pitwall.sources.versioned import AppendLog
from pitwall.specs import ENTRY_KEY, LAP_KEY, LAP_TIMES
from pitwall.streaming.deliveries import STREAM_ORDER
from pitwall.streaming.live_table import LiveTable

SESSION_GAP = timedelta(minutes=5)
TRAFFIC_WINDOW = timedelta(minutes=5)
LATE_AFTER = timedelta(minutes=10)


def _window_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing ``time_col``, aligned to the UTC hour."""
    micros = F.unix_micros(time_col)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(duration // timedelta(microseconds=1)))
    )


class LapChanges(LiveTable):
    """A change log of each lap's first record and every record that differs from the previous one.

    Redelivered duplicates produce no row but are kept in ``history``, because an out-of-order
    delivery can fall between two identical records and turn the second into a change.
    """

    SCHEMA = (
        "race_id bigint, driver_id bigint, lap int, version int, delivery_id bigint, "
        "position int, time string, milliseconds int, previous_ms int"
    )
    KEY = LAP_KEY
    _VALUES = ("position", "time", "milliseconds")

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        schema = f"{LAP_TIMES.schema.toDDL()}, delivery_id bigint, record_index int"
        self.history = AppendLog(spark, f"{location}/history", schema, LAP_KEY)

    def prepare(self, laps: DataFrame) -> DataFrame:
        return laps.select(*self.history.schema.names)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.history.commit(batch_id, batch)
        records = batch.unionByName(
            self.history.lookup(batch.select(*LAP_KEY), before=batch_id)
        )
        records = records.withColumn("values", F.struct(*self._VALUES))

        lag_agg = {"previous": row_before(STREAM_ORDER, "values")}
        changes = with_running_aggregates(
            records, LAP_KEY, STREAM_ORDER, lag_agg, census=records
        ).filter(~F.col("values").eqNullSafe(F.col("previous.values")))
        count_agg = {"earlier": count_before()}
        numbered = with_running_aggregates(
            changes, LAP_KEY, STREAM_ORDER, count_agg, census=records
        )
        self.table.commit(
            batch_id,
            numbered.withColumns(
                {
                    "version": F.col("earlier") + 1,
                    "previous_ms": F.col("previous.values.milliseconds"),
                }
            ),
        )


class MissingLaps(LiveTable):
    """Tracks gaps in each entry's lap numbers so they can be re-requested. Late laps fill them.

    The table has one row per contiguous range of received laps, plus the preceding gap's start.
    """

    SCHEMA = "race_id bigint, driver_id bigint, first_missing int, first_seen int, last_seen int"
    KEY = ENTRY_KEY

    def prepare(self, laps: DataFrame) -> DataFrame:
        lap = F.col("lap")
        return laps.filter(lap >= 1).select(
            *ENTRY_KEY, lap.alias("first_seen"), lap.alias("last_seen")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.table.lookup(batch.select(*ENTRY_KEY), before=batch_id)
        intervals = batch.distinct().unionByName(existing.drop("first_missing"))
        merged = merge_intervals(
            intervals, ENTRY_KEY, "first_seen", "last_seen", max_gap=F.lit(1)
        )
        entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("first_seen")
        gap_start = F.lag("last_seen", default=0).over(entry_window) + 1
        self.table.commit(batch_id, merged.withColumn("first_missing", gap_start))

    def read(self) -> DataFrame:
        gaps = self.table.read().select(
            *ENTRY_KEY,
            "first_missing",
            (F.col("first_seen") - 1).alias("last_missing"),
            (F.col("first_seen") - F.col("first_missing")).alias("missing_laps"),
        )
        return gaps.filter(F.col("missing_laps") > 0)


class DriverSessions(LiveTable):
    """Sessionizes each car's records. More than five minutes of inactivity ends a session.

    Spark's session windows would have to drop late records or re-emit all sessions in every batch.
    Instead, sessions are stored as intervals that new records extend or merge.
    """

    SCHEMA = (
        "race_id bigint, driver_id bigint, first_sent_at timestamp, last_sent_at timestamp, "
        "records bigint, first_lap int, last_lap int"
    )
    KEY = ENTRY_KEY

    def prepare(self, laps: DataFrame) -> DataFrame:
        return laps.select(*LAP_KEY, "sent_at")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        # Records in one SESSION_GAP window share a session, so pre-aggregate before the shuffle.
        partial_sessions = batch.groupBy(
            *ENTRY_KEY, _window_start("sent_at", SESSION_GAP).alias("slot")
        ).agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("records"),
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
        )
        existing = self.table.lookup(batch.select(*ENTRY_KEY), before=batch_id)
        sessions = merge_intervals(
            partial_sessions.drop("slot").unionByName(existing),
            ENTRY_KEY,
            "first_sent_at",
            "last_sent_at",
            F.lit(SESSION_GAP),
            F.sum("records").alias("records"),
            F.min("first_lap").alias("first_lap"),
            F.max("last_lap").alias("last_lap"),
        )
        self.table.commit(batch_id, sessions)


class WindowTraffic(LiveTable):
    """Tracks record volume, duplicates and lateness per race in five-minute ``sent_at`` windows.

    Spark's state store holds the totals and deduplication state. Only updated windows are emitted.
    """

    SCHEMA = (
        "window_start timestamp, race_id bigint, records bigint, distinct_laps bigint, "
        "late_records bigint, max_delay_seconds bigint"
    )
    KEY = ("window_start", "race_id")

    def prepare(self, laps: DataFrame) -> DataFrame:
        windowed = laps.withColumn(
            "window_start", _window_start("sent_at", TRAFFIC_WINDOW)
        )
        delay_micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
        records = windowed.select(
            *self.KEY, (delay_micros / 1_000_000).alias("delay_seconds")
        )
        # Streaming does not support distinct counts, so union in one row per lap and window.
        distinct_laps = windowed.select("window_start", *LAP_KEY).dropDuplicates()
        delay_seconds = F.col("delay_seconds")
        return (
            union_all([records, distinct_laps])
            .groupBy(*self.KEY)
            .agg(
                F.count(delay_seconds).alias("records"),
                F.count("lap").alias("distinct_laps"),
                F.count_if(delay_seconds > LATE_AFTER.total_seconds()).alias(
                    "late_records"
                ),
                F.floor(F.max(delay_seconds)).alias("max_delay_seconds"),
            )
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, batch)
