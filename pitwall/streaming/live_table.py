"""Base class for tables maintained incrementally from the lap stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall.sources.versioned import KeyedTable
from pitwall.streaming import runtime
from pitwall.streaming.deliveries import typed_laps


class LiveTable(ABC):
    """A persisted table updated by each micro-batch of laps.

    A batch reads and overwrites only the affected keys. It reads their pre-batch state and commits
    under its batch id, so retrying a failed batch cannot double-count. There is no watermark: late
    records are always processed, and the final table is independent of batch boundaries and
    arrival order.
    """

    SCHEMA: str
    KEY: Sequence[str]

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self.table = KeyedTable(spark, f"{location}/table", self.SCHEMA, self.KEY)

    def start(
        self, deliveries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of deliveries, resuming from the last checkpoint."""
        prepared = self.prepare(typed_laps(deliveries))
        return runtime.for_each_batch(prepared, self.update, self.location, interval)

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self.table.read()

    @abstractmethod
    def prepare(self, laps: DataFrame) -> DataFrame:
        """Transform the stream of typed laps into the input for :meth:`update`."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch."""
