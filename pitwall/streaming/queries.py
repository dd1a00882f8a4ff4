"""Streaming jobs exposed as queries over a directory of tables.

Each query reads its source as a stream, runs the job in a scratch directory until all available
data is processed, and returns the job's output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.messages import MESSAGE_FIELDS, parse_message
from pitwall.operators.rows import rename, with_column_once
from pitwall.plans.queries import land_source_dataset
from pitwall.scratch import create_scratch_folder
from pitwall.sources.lake import Lake
from pitwall.sources.raw_zone import stream_dataset
from pitwall.specs import LAP_KEY, LAP_TIMES
from pitwall.streaming import runtime
from pitwall.streaming.archive import RecordArchive
from pitwall.streaming.broker import FolderTopic, TopicConsumer, publish_to_topic
from pitwall.streaming.consumer import LapStore
from pitwall.streaming.live_fact import LiveFact
from pitwall.streaming.live_table import LiveTable
from pitwall.streaming.monitoring import (
    DriverSessions,
    LapChanges,
    MissingLaps,
    WindowTraffic,
)
from pitwall.streaming.producer import MessageStream
from pitwall.streaming.race_tables import EnrichedLaps, Leaderboard, PersonalBests

TRIAL_RUN_LINES = 51


def delivery_stream(lake: Lake) -> DataFrame:
    """Read the lake's ``lap_deliveries`` table as a stream."""
    return runtime.stream_table(lake, "lap_deliveries")


def publish_feed(lake: Lake, cap: int | None = None) -> MessageStream:
    """Publish the lake's ``lap_feed`` to a new message stream and return the stream."""
    stream = MessageStream(
        lake.spark, create_scratch_folder(lake.spark, "streams"), "lap_times"
    )
    stream.publish(lake.path("lap_feed"), cap=cap).awaitTermination()
    return stream


def consume_deliveries(lake: Lake, key: Sequence[str] = LAP_KEY) -> LapStore:
    """Consume the lake's ``lap_deliveries`` into a new lap store and return the store."""
    store = LapStore(lake.spark, create_scratch_folder(lake.spark, "lap-store"), key)
    store.start(delivery_stream(lake)).awaitTermination()
    return store


def _parse_message_fields(messages: DataFrame) -> DataFrame:
    parsed = with_column_once(messages, "fields", parse_message(F.col("message")))
    return parsed.select(*messages.columns, "fields.*")


def _process_available_deliveries(table: LiveTable, lake: Lake) -> DataFrame:
    table.start(delivery_stream(lake)).awaitTermination()
    return table.read()


def stream_publish_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each line of the timing feed as a JSON message, and read the messages back."""
    return _parse_message_fields(publish_feed(Lake(spark, data_dir)).read())


def stream_publish_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the first 51 feed lines as a trial run of the producer."""
    published = publish_feed(Lake(spark, data_dir), cap=TRIAL_RUN_LINES).read()
    return _parse_message_fields(published).select("line_no", *MESSAGE_FIELDS)


def stream_publish_lap_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lap files directly from their landing folder, each line exactly once and in order."""
    stream = MessageStream(
        spark, create_scratch_folder(spark, "streams"), LAP_TIMES.name
    )
    stream.publish_files(
        land_source_dataset(spark, data_dir, LAP_TIMES.name)
    ).awaitTermination()
    column_mapping = {"source_line": "line_no", "line_no": "sequence_no"}
    return _parse_message_fields(rename(stream.read_with_origin(), column_mapping))


def stream_consume_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the timing feed through a partitioned topic and return each lap's latest message."""
    topic = FolderTopic(LAP_TIMES.name, create_scratch_folder(spark, "broker"))
    feed = runtime.stream_table(Lake(spark, data_dir), "lap_feed")
    publish_to_topic(
        feed, topic, create_scratch_folder(spark, "producer")
    ).awaitTermination()
    consumer = TopicConsumer(spark, create_scratch_folder(spark, "lap-store"))
    consumer.start(topic).awaitTermination()
    return consumer.read()


def replay_failed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the valid records from failed deliveries and return the updated lap table."""
    return consume_deliveries(Lake(spark, data_dir)).replay()


def stream_store_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the deliveries into a table that holds the latest message for each lap."""
    return consume_deliveries(Lake(spark, data_dir)).read()


def stream_failed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that were not fully stored, with each failure's index and reason."""
    return consume_deliveries(Lake(spark, data_dir)).failed_deliveries()


def lap_stream_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the timing feed through producer, transport and consumer into the keyed lap table."""
    stream = publish_feed(Lake(spark, data_dir))
    store = LapStore(spark, create_scratch_folder(spark, "lap-store"))
    store.start_from_messages(stream.subscribe()).awaitTermination()
    return store.read()


def stream_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every delivered record with its decoded content or the reason decoding failed."""
    archive = RecordArchive(spark, create_scratch_folder(spark, "archive"))
    archive.start(delivery_stream(Lake(spark, data_dir))).awaitTermination()
    return archive.read()


def stream_lap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new laps and corrections, versioned per lap, excluding redelivered duplicates."""
    return _process_available_deliveries(
        LapChanges(spark, create_scratch_folder(spark, "changes")),
        Lake(spark, data_dir),
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live leaderboard for each race, with corrections applied."""
    return _process_available_deliveries(
        Leaderboard(spark, create_scratch_folder(spark, "leaderboard")),
        Lake(spark, data_dir),
    )


def stream_window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, distinct laps and late arrivals per race and five-minute window."""
    return _process_available_deliveries(
        WindowTraffic(spark, create_scratch_folder(spark, "traffic")),
        Lake(spark, data_dir),
    )


def stream_enrich_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed laps with season, circuit, driver surname and team."""
    lake = Lake(spark, data_dir)
    return _process_available_deliveries(
        EnrichedLaps(spark, create_scratch_folder(spark, "enriched"), lake), lake
    )


def stream_missing_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing lap numbers for each driver and race."""
    return _process_available_deliveries(
        MissingLaps(spark, create_scratch_folder(spark, "holes")), Lake(spark, data_dir)
    )


def stream_personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert per personal best lap in a race, flagging those that were fastest overall."""
    return _process_available_deliveries(
        PersonalBests(spark, create_scratch_folder(spark, "alerts")),
        Lake(spark, data_dir),
    )


def stream_driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's activity sessions. Gaps indicate timing outages or race stoppages."""
    return _process_available_deliveries(
        DriverSessions(spark, create_scratch_folder(spark, "sessions")),
        Lake(spark, data_dir),
    )


def stream_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean each new lap file exactly once, recording every row's source file."""
    laps = stream_dataset(
        spark, land_source_dataset(spark, data_dir, LAP_TIMES.name), LAP_TIMES
    )
    return runtime.append_available_to_table(laps, create_scratch_folder(spark, "laps"))


def stream_fact_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the results fact incrementally as results and qualifying rows arrive in any order."""
    fact = LiveFact(Lake(spark, data_dir), create_scratch_folder(spark, "fact"))
    fact.start().awaitTermination()
    return fact.read()
