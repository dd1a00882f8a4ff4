"""An append-only log of every record delivered by the transport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.messages import MESSAGE_FIELDS
from pitwall.streaming import runtime
from pitwall.streaming.deliveries import STREAM_ORDER, decode_records

_SCHEMA = "delivery_id bigint, record_index int, received_at timestamp, " + ", ".join(
    f"{name} string" for name in ("status", *MESSAGE_FIELDS, "data")
)


class RecordArchive:
    """Stores every record with its decoding status, plus the raw payload if decoding failed.

    The log and the quarantine share one Parquet table, so a single exactly-once write covers both.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def start(
        self, deliveries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start archiving a stream of deliveries, resuming from the last checkpoint."""
        quarantined_payload = F.when(F.col("status") != "ok", F.col("data")).alias(
            "data"
        )
        records = decode_records(deliveries).select(
            *STREAM_ORDER, "received_at", "status", *MESSAGE_FIELDS, quarantined_payload
        )
        return runtime.append_to_table(records, self.location, interval)

    def read(self) -> DataFrame:
        """Return the log with one row per record, including duplicates."""
        return self._stored().drop("data")

    def quarantine(self) -> DataFrame:
        """Return the records that failed to decode, with their raw payloads."""
        return self._stored().filter(F.col("status") != "ok").drop(*MESSAGE_FIELDS)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(
            runtime.table_path(self.location)
        )
