"""Stream laps through a partitioned message broker whose records have binary keys and values.

The value is the JSON message with an extra ``line_no`` field. The consumer orders messages by that
field alone, so it tolerates duplicate and out-of-order records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.messages import MESSAGE_FIELDS, parse_message
from pitwall.operators.rows import (
    all_not_null,
    repartition_across_cores,
    with_column_once,
)
from pitwall.sources.versioned import KeyedTable
from pitwall.specs import ENTRY_KEY, LAP_KEY
from pitwall.streaming import runtime
from pitwall.streaming.file_log import FileLog
from pitwall.streaming.producer import to_messages

RECORD_SCHEMA = "key binary, value binary, partition int, offset bigint"

_VALUE_FIELDS = (*MESSAGE_FIELDS, "line_no")
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


class Topic(Protocol):
    """A topic to publish and subscribe to. Records with the same key go to the same partition."""

    def publish(
        self, records: DataFrame, location: str, interval: str | None
    ) -> StreamingQuery:
        """Publish a stream of ``key`` and ``value`` columns, checkpointing under ``location``."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all partitions from the earliest offset as :data:`RECORD_SCHEMA` rows."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic that uses Spark's Kafka connector, with options like ``kafka.bootstrap.servers``."""

    name: str
    options: Mapping[str, str] = field(repr=False)

    def publish(
        self, records: DataFrame, location: str, interval: str | None
    ) -> StreamingQuery:
        writer = runtime.create_stream_writer(records, location, interval).format(
            "kafka"
        )
        return writer.options(**self.options, topic=self.name).start()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": self.name,
        }
        return spark.readStream.format("kafka").options(**options).load()


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files under ``root``, for running without a broker."""

    name: str
    root: str
    partitions: int = 8

    def publish(
        self, records: DataFrame, location: str, interval: str | None
    ) -> StreamingQuery:
        """Publish records (single producer only). Offsets increase, with gaps between batches."""
        log = self._log(records.sparkSession)

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
            partitioned = batch.repartition(self.partitions, "key").withColumns(
                {
                    "partition": F.spark_partition_id(),
                    "offset": row_index + (batch_id << _ROW_BITS),
                }
            )
            log.append(partitioned, batch_id)

        writer = runtime.create_stream_writer(
            records.select("key", "value"), location, interval
        )
        return writer.foreachBatch(append_batch).start()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return self._log(spark).subscribe(RECORD_SCHEMA)

    def _log(self, spark: SparkSession) -> FileLog:
        return FileLog(spark, f"{self.root}/{self.name}")


def publish_to_topic(
    feed: DataFrame,
    topic: Topic,
    location: str,
    partition_by: Sequence[str] = ENTRY_KEY,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish one record per non-blank feed line, resuming from the checkpoint in ``location``."""
    lines = repartition_across_cores(feed, "line_no").withColumn(
        "line_no", F.col("line_no").cast("string")
    )
    records = to_messages(lines, partition_by, _VALUE_FIELDS).select(
        F.col("partition_key").cast("binary").alias("key"),
        F.col("message").cast("binary").alias("value"),
    )
    return topic.publish(records, location, interval)


class TopicConsumer:
    """Upserts a topic into a table, keeping the message with the highest ``line_no`` per key.

    Attributes:
        table: The fields and ``line_no`` of the latest message for each key.
        rejected: Invalid records, keyed by partition and offset, with a rejection ``reason``:
            ``bad_utf8``, ``bad_json``, ``no_line_no`` or ``missing_key``.
    """

    def __init__(
        self, spark: SparkSession, location: str, key: Sequence[str] = LAP_KEY
    ) -> None:
        self.spark = spark
        self.location = location
        fields_ddl = ", ".join(f"{name} string" for name in MESSAGE_FIELDS)
        self.table = KeyedTable(
            spark, f"{location}/laps", f"{fields_ddl}, line_no bigint", key
        )
        rejected_schema = f"{RECORD_SCHEMA}, reason string"
        rejected_key = ("partition", "offset")
        self.rejected = KeyedTable(
            spark, f"{location}/rejected", rejected_schema, rejected_key
        )

    def start(self, topic: Topic, interval: str | None = None) -> StreamingQuery:
        """Consume the topic, resuming from the last checkpoint."""
        records = self._decode(topic.subscribe(self.spark))
        return runtime.for_each_batch(records, self._store, self.location, interval)

    def read(self) -> DataFrame:
        """Return the latest message for each key."""
        return self.table.read()

    def _decode(self, records: DataFrame) -> DataFrame:
        text = F.try_validate_utf8(F.col("value").cast("string"))
        parsed = with_column_once(records, "fields", parse_message(text, _VALUE_FIELDS))
        decoded = parsed.select("*", "fields.*").withColumn(
            "line_no", F.col("line_no").try_cast("bigint")
        )
        reason = (
            F.when(text.isNull(), "bad_utf8")
            .when(F.isnull("fields"), "bad_json")
            .when(F.isnull("line_no"), "no_line_no")
            .when(~all_not_null(*self.table.key), "missing_key")
        )
        return decoded.withColumn("reason", reason).drop("fields")

    def _store(self, records: DataFrame, batch_id: int) -> None:
        """Write rejected and valid records idempotently. The batch id is unused and may reset."""
        is_valid = F.col("reason").isNull()
        self.rejected.commit(
            self.rejected.next_version, records.filter(~is_valid).distinct()
        )
        self.table.upsert(
            self.table.next_version, records.filter(is_valid), ["line_no"]
        )
