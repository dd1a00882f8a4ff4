"""Producer that converts timing feed lines to messages, and a file-backed message stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.messages import MESSAGE_FIELDS, parse_line, to_base64, to_message
from pitwall.functions.text import is_blank
from pitwall.operators.rows import repartition_across_cores, with_column_once
from pitwall.scratch import materialize, scratch_scope
from pitwall.sources.raw_zone import SOURCE_KEY, stream_lines
from pitwall.specs import ENTRY_KEY, FEED_SCHEMA
from pitwall.streaming import runtime
from pitwall.streaming.file_log import FileLog

MESSAGE_SCHEMA = "line_no bigint, partition_key string, message string"
ORIGIN_SCHEMA = f"{SOURCE_KEY} string, source_line bigint"

# For file input, each batch's line numbers are offset by batch_id << _BATCH_BITS.
_BATCH_BITS = 38
_ALL_FILES = 2**31 - 1


def parse_feed(feed: DataFrame) -> DataFrame:
    """Drop blank lines and replace ``line`` with its six parsed string fields."""
    line = F.col("line")
    parsed = with_column_once(feed.filter(~is_blank(line)), "cells", parse_line(line))
    return parsed.select(*feed.drop("line").columns, "cells.*")


def to_messages(
    feed: DataFrame,
    partition_by: Sequence[str] = ENTRY_KEY,
    fields: Sequence[str] = MESSAGE_FIELDS,
) -> DataFrame:
    """Convert each non-blank line to a JSON ``message`` with a non-null ``partition_key``.

    The default key keeps each car's laps in order while distributing a large race across shards.
    """
    key_parts = (F.coalesce(name, F.lit("")) for name in partition_by)
    return parse_feed(feed).select(
        *feed.drop("line").columns,
        F.concat_ws("/", *key_parts).alias("partition_key"),
        to_message(F.struct(*fields)).alias("message"),
    )


def to_deliveries(messages: DataFrame, batch_size: int = 500) -> DataFrame:
    """Group a batch of messages into the consumer's delivery format: arrays of base64 records.

    Line numbers are unique, so an array holds at most ``batch_size`` records. Each record keeps its
    ``line_no``, which orders the records even if two micro-batches share a ``delivery_id``.
    """
    line_no = F.col("line_no")
    record = F.struct(
        F.struct(line_no, to_base64(F.col("message")).alias("data")).alias("kinesis")
    )
    delivery_id = (line_no - F.pmod(line_no, F.lit(batch_size))).alias("delivery_id")
    return messages.groupBy(delivery_id).agg(
        F.sort_array(F.collect_list(record)).alias("records")
    )


class MessageStream:
    """A named message stream, stored as an append-only Parquet table under ``root``.

    A stream has a single producer, which reads either a feed table or a folder of files and
    publishes each line exactly once across restarts. For trial runs, ``cap`` limits publishing to
    the first ``cap`` available lines. ``line_no`` defines the message order.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark = spark
        self.location = f"{root}/{name}"
        self._log = FileLog(spark, self.location)

    def publish(
        self,
        feed_path: str,
        partition_by: Sequence[str] = ENTRY_KEY,
        cap: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Publish the lines of a feed table."""

        def publish_batch(lines: DataFrame, batch_id: int) -> None:
            self._append(lines, batch_id, partition_by, cap)

        # The first lines may be in any file, so a capped run reads all pending files in one batch.
        max_files_per_batch = None if cap is None else _ALL_FILES
        feed = runtime.read_stream(
            self.spark, feed_path, FEED_SCHEMA, max_files_per_batch
        )
        return (
            runtime.create_stream_writer(feed, self.location, interval)
            .foreachBatch(publish_batch)
            .start()
        )

    def publish_files(
        self,
        folder: str,
        partition_by: Sequence[str] = ENTRY_KEY,
        cap: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Publish the CSV files that land under ``folder``, preserving line order.

        New files are ordered after those already published, and by name within a batch. Hidden
        files are skipped, and a file must be fully written when it appears.
        """

        def publish_batch(lines: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self._append(
                    _add_line_numbers(lines, batch_id), batch_id, partition_by, cap
                )

        line_stream = stream_lines(self.spark, folder)
        return (
            runtime.create_stream_writer(line_stream, self.location, interval)
            .foreachBatch(publish_batch)
            .start()
        )

    def read(self) -> DataFrame:
        """Return all messages published so far."""
        return self._log.read(MESSAGE_SCHEMA)

    def read_with_origin(self) -> DataFrame:
        """Return all messages, with the source key and 1-based line number for those from files."""
        return self._log.read(f"{ORIGIN_SCHEMA}, {MESSAGE_SCHEMA}")

    def subscribe(self) -> DataFrame:
        """Stream the messages from the beginning."""
        return self._log.subscribe(MESSAGE_SCHEMA)

    def _append(
        self,
        lines: DataFrame,
        batch_id: int,
        partition_by: Sequence[str],
        cap: int | None,
    ) -> None:
        if cap is None:
            lines = repartition_across_cores(lines, "line_no")
        else:
            remaining = max(cap - self.read().count(), 0)
            lines = (
                lines.filter(~is_blank(F.col("line")))
                .orderBy("line_no")
                .limit(remaining)
            )
        self._log.append(to_messages(lines, partition_by), batch_id)


def _add_line_numbers(lines: DataFrame, batch_id: int) -> DataFrame:
    """Number a batch of lines within their file (``source_line``) and the stream (``line_no``).

    A task reads an input split sequentially, so row ids follow line order within a split. Only the
    list of splits, which Spark already holds in memory, needs to be sorted.
    """
    split_key = [SOURCE_KEY, "split_start"]
    lines = materialize(
        lines.withColumn("row", F.monotonically_increasing_id()), "lines"
    )
    splits = lines.groupBy(*split_key).agg(
        F.max("row").alias("last_row"), F.count("*").alias("rows")
    )
    splits = splits.withColumns(
        {
            "through_file": F.sum("rows").over(
                Window.partitionBy(SOURCE_KEY).orderBy(*split_key)
            ),
            "through_batch": F.sum("rows").over(Window.orderBy(*split_key)),
        }
    )
    rows_after = F.col("last_row") - F.col("row")
    return lines.join(splits, split_key).select(
        SOURCE_KEY,
        (F.col("through_file") - rows_after).alias("source_line"),
        (F.col("through_batch") - rows_after + (batch_id << _BATCH_BITS)).alias(
            "line_no"
        ),
        "line",
    )
