"""An exactly-once sink for micro-batches that need operations unsupported in streaming plans."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall import filesystem
from pitwall.streaming import runtime


class FileLog:
    """A plain, append-only Parquet table under a job's ``location``, readable as a stream.

    Each batch is written to a staging directory and marked complete before its files are moved
    into the table. A retried batch therefore moves only the files that are still staged.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.path = runtime.table_path(location)
        self._staging = f"{location}/batches"
        filesystem.make_folder(spark, self.path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. Idempotent for a given ``batch_id``."""
        batch_dir = f"{self._staging}/{batch_id}"
        completed_attempts = filesystem.list_visible_children(
            self.spark, f"{batch_dir}/complete"
        )
        attempt_id = completed_attempts[0] if completed_attempts else uuid.uuid4().hex
        if not completed_attempts:
            df.write.parquet(f"{batch_dir}/{attempt_id}")
            filesystem.create_marker(self.spark, f"{batch_dir}/complete/{attempt_id}")
        for name in filesystem.list_visible_children(
            self.spark, f"{batch_dir}/{attempt_id}"
        ):
            filesystem.move(
                self.spark, f"{batch_dir}/{attempt_id}/{name}", f"{self.path}/{name}"
            )

    def read(self, schema: StructType | str) -> DataFrame:
        """Return all rows appended so far."""
        return self.spark.read.schema(schema).parquet(filesystem.escape_glob(self.path))

    def subscribe(self, schema: StructType | str) -> DataFrame:
        """Stream the table from the beginning."""
        return runtime.read_stream(self.spark, self.path, schema)
