"""Individual producer and consumer stages as streaming queries over a directory of tables.

Each query runs the same code as the full job but stops after a given stage, to show the
intermediate lap records at that point in the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.scratch import create_scratch_folder
from pitwall.sources.lake import Lake
from pitwall.specs import ENTRY_KEY
from pitwall.streaming import deliveries, producer, runtime
from pitwall.streaming.queries import (
    TRIAL_RUN_LINES,
    consume_deliveries,
    delivery_stream,
    publish_feed,
)


def _feed_stream(lake: Lake) -> DataFrame:
    return runtime.stream_table(lake, "lap_feed")


def _materialize_stream(stream_df: DataFrame) -> DataFrame:
    return runtime.append_available_to_table(
        stream_df, create_scratch_folder(stream_df.sparkSession, "stage")
    )


def stream_csv_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line into six named string columns."""
    return _materialize_stream(producer.parse_feed(_feed_stream(Lake(spark, data_dir))))


def stream_encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feed line as a JSON message."""
    return _materialize_stream(
        producer.to_messages(_feed_stream(Lake(spark, data_dir))).drop("partition_key")
    )


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed and return the stored records: order, partition key and message."""
    return publish_feed(Lake(spark, data_dir)).read()


def stream_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish at most ``TRIAL_RUN_LINES`` feed lines and return the stored records."""
    return publish_feed(Lake(spark, data_dir), cap=TRIAL_RUN_LINES).read()


def stream_explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode deliveries into one row per record, leaving the payloads encoded."""
    return _materialize_stream(
        deliveries.explode_records(delivery_stream(Lake(spark, data_dir)))
    )


def stream_decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's message text and report which decoding step failed, if any."""
    decoded_df = deliveries.decode_records(delivery_stream(Lake(spark, data_dir)))
    return _materialize_stream(
        decoded_df.select(*deliveries.STREAM_ORDER, "status", "message")
    )


def stream_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert messages by race and driver only, keeping the latest message per key."""
    return consume_deliveries(Lake(spark, data_dir), key=ENTRY_KEY).read()
