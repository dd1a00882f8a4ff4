"""Helpers for reading Parquet tables as streams and starting checkpointed queries.

Each job stores its checkpoint and tables under one ``location``, and resumes when restarted with
the same location. Without an ``interval``, a query processes the available data and stops. With
one, such as ``"30 seconds"``, it keeps running on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitwall import filesystem
from pitwall.scratch import scratch_scope
from pitwall.sources.lake import Lake
from pitwall.specs import TABLE_SCHEMAS

_BATCH_BYTES_PER_CORE = 64 * 1024 * 1024


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a directory, as a stream.

    By default, a backlog is split into micro-batches sized by the cluster's core count.
    """
    # By default Spark ignores a new file whose timestamp is a week behind the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs, so match the file with a glob.
        parent_dir, _, file_name = filesystem.escape_glob(
            filesystem.qualified(spark, path)
        ).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)


def stream_table(
    lake: Lake, table_name: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a lake table as a stream, using its declared schema."""
    return read_stream(
        lake.spark,
        lake.path(table_name),
        TABLE_SCHEMAS[table_name],
        max_files_per_batch,
    )


def create_stream_writer(
    rows: DataFrame, location: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer configured with the job's checkpoint location and trigger."""
    writer = rows.writeStream.option("checkpointLocation", f"{location}/checkpoint")
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def append_to_table(
    rows: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet table under ``location`` with exactly-once semantics."""
    return (
        create_stream_writer(rows, location, interval)
        .format("parquet")
        .start(table_path(location))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Blocks lost on executor failure are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def for_each_batch(
    rows: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and its ID, caching the batch for reuse."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), cached(batch_df):
            batch_fn(batch_df, batch_id)

    return (
        create_stream_writer(rows, location, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def table_path(location: str) -> str:
    """Return the output path used by :func:`append_to_table`."""
    return f"{location}/table"


def append_available_to_table(rows: DataFrame, location: str) -> DataFrame:
    """Append all available data to the table under ``location`` and return the table."""
    append_to_table(rows, location).awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path(location))
