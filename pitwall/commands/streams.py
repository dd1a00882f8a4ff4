"""Commands for the streaming jobs. Each resumes from the checkpoint in its location."""

from __future__ import annotations

import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall.commands.arguments import CommandRegistry
from pitwall.sources.lake import Lake
from pitwall.sources.raw_zone import stream_dataset
from pitwall.specs import DELIVERY_SCHEMA, ENTRY_KEY, FEED_SCHEMA, LAP_KEY, SPECS
from pitwall.streaming import runtime
from pitwall.streaming.archive import RecordArchive
from pitwall.streaming.broker import (
    FolderTopic,
    KafkaTopic,
    Topic,
    TopicConsumer,
    publish_to_topic,
)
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

_JOBS = {
    "archive": RecordArchive,
    "changes": LapChanges,
    "enriched-laps": EnrichedLaps,
    "latest-laps": LapStore,
    "leaderboard": Leaderboard,
    "missing-laps": MissingLaps,
    "personal-bests": PersonalBests,
    "sessions": DriverSessions,
    "traffic": WindowTraffic,
}


def _create_job(
    spark: SparkSession, args: Namespace
) -> LiveTable | LapStore | RecordArchive:
    job_class = _JOBS[args.job]
    if job_class is LapStore:
        return LapStore(spark, args.location, args.key)
    if job_class is EnrichedLaps:
        return EnrichedLaps(spark, args.location, Lake(spark, args.tables))
    return job_class(spark, args.location)


def _create_topic(args: Namespace) -> Topic:
    if args.broker.endswith(".json"):
        return KafkaTopic(
            args.topic, json.loads(Path(args.broker).read_text(encoding="utf-8"))
        )
    return FolderTopic(args.topic, args.broker)


def _publish_files(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish lap CSV files to a named stream as they arrive in a folder."""
    stream = MessageStream(spark, args.streams, args.name)
    return stream.publish_files(args.folder, args.partition_by, args.cap, args.every)


def _publish(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish a feed table to a named stream."""
    stream = MessageStream(spark, args.streams, args.name)
    return stream.publish(args.feed, args.partition_by, args.cap, args.every)


def _consume(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Consume a named stream and store the latest message per key."""
    messages = MessageStream(spark, args.streams, args.name).subscribe()
    return LapStore(spark, args.location, args.key).start_from_messages(
        messages, args.every
    )


def _publish_topic(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish a feed table to a topic. BROKER is a folder, or a JSON file of Kafka options."""
    feed = runtime.read_stream(spark, args.feed, FEED_SCHEMA)
    return publish_to_topic(
        feed, _create_topic(args), args.location, args.partition_by, args.every
    )


def _consume_topic(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Consume a topic and store the latest message per key. See publish-topic for BROKER."""
    return TopicConsumer(spark, args.location, args.key).start(
        _create_topic(args), args.every
    )


def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay valid records from failed deliveries into the latest-laps table."""
    return LapStore(spark, args.location, args.key).replay().groupBy("outcome").count()


def _follow(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a live table from a folder of deliveries."""
    deliveries = runtime.read_stream(spark, args.deliveries, DELIVERY_SCHEMA)
    return _create_job(spark, args).start(deliveries, args.every)


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a live table."""
    return _create_job(spark, args).read()


def _watch(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Clean a dataset's files as they arrive and append the rows to LOCATION/table."""
    cleaned_stream = stream_dataset(spark, args.raw, SPECS[args.dataset])
    return runtime.append_to_table(cleaned_stream, args.location, args.every)


def _grow_fact(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append fact rows to LOCATION/table as results and qualifying files arrive."""
    return LiveFact(Lake(spark, args.tables), args.location).start(args.every)


def register(commands: CommandRegistry) -> None:
    """Register the streaming commands and their arguments."""
    publish = commands.add("publish", _publish, "feed", "streams", "name")
    publish_files = commands.add(
        "publish-files", _publish_files, "folder", "streams", "name"
    )
    consume = commands.add("consume", _consume, "streams", "name", "location")
    publish_topic = commands.add(
        "publish-topic", _publish_topic, "feed", "broker", "topic", "location"
    )
    consume_topic = commands.add(
        "consume-topic", _consume_topic, "broker", "topic", "location"
    )
    replay = commands.add("replay", _replay, "location")
    follow = commands.add("follow", _follow, "deliveries", "location")
    show = commands.add("show", _show, "location")
    watch = commands.add("watch", _watch, "raw", "location")
    watch.add_argument("dataset", choices=SPECS)
    grow_fact = commands.add("grow-fact", _grow_fact, "tables", "location")

    for command in (publish, publish_files):
        command.add_argument(
            "--cap", type=int, help="publish only the first so many lines"
        )
    for command in (publish, publish_files, publish_topic):
        command.add_argument("--partition-by", nargs="+", default=ENTRY_KEY)
    for command in (follow, show):
        command.add_argument("job", choices=_JOBS)
        command.add_argument(
            "--tables", default=".", help="the clean tables, for enriched-laps"
        )
    for command in (consume, consume_topic, replay, follow, show):
        command.add_argument(
            "--key", nargs="+", default=LAP_KEY, help="the key of latest-laps"
        )
    for command in (
        publish,
        publish_files,
        consume,
        publish_topic,
        consume_topic,
        follow,
        watch,
        grow_fact,
    ):
        command.add_argument(
            "--every", help="keep running at this interval, such as '30 seconds'"
        )
