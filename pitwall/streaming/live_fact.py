"""Build the results fact table incrementally from the results and qualifying streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.joins import filter_by_keys
from pitwall.plans import facts
from pitwall.scratch import create_scratch_folder, scratch_scope
from pitwall.sources.lake import Lake
from pitwall.specs import ENTRY_KEY
from pitwall.streaming import runtime
from pitwall.streaming.file_log import FileLog

_RESULT_COLUMNS = (
    "result_id",
    "constructor_id",
    "position",
    "laps",
    "fastest_lap_speed",
)
_GROWING_DIMENSIONS = {
    "races": "race_id",
    "drivers": "driver_id",
    "constructors": "constructor_id",
}


class LiveFact:
    """Appends fact rows to the table under ``location``, treating other lake tables as static.

    Results and qualifying rows are matched by a stream-stream join on the entry key, which is not
    skewed by any one race or driver. The join emits each pair exactly once and has no watermark,
    since either side can be arbitrarily late. Dimensions are then joined to each micro-batch.
    """

    def __init__(self, lake: Lake, location: str) -> None:
        self.lake = lake
        self.location = location
        self._log = FileLog(lake.spark, location)

    def start(
        self, interval: str | None = None, max_files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Stream the files of both source tables, resuming from the last checkpoint."""
        results, qualifying = (
            runtime.stream_table(self.lake, name, max_files_per_batch)
            for name in ("results", "qualifying")
        )
        pairs = facts.join_qualifying(
            results.select(*ENTRY_KEY, *_RESULT_COLUMNS), qualifying
        )
        writer = runtime.create_stream_writer(pairs, self.location, interval)
        return writer.foreachBatch(self._append).start()

    def read(self) -> DataFrame:
        """Return the fact rows written so far."""
        return self._log.read(facts.empty_results_fact(self.lake.spark).schema)

    def with_dimensions(self, pairs: DataFrame) -> DataFrame:
        """Build fact rows from result/qualifying pairs, shuffling only matching dimension rows."""
        dimensions = {
            name: filter_by_keys(self.lake[name], pairs.select(key))
            for name, key in _GROWING_DIMENSIONS.items()
        }
        joined = facts.join_dimensions(
            pairs, dimensions | {"circuits": self.lake["circuits"]}
        )
        return facts.to_fact_rows(joined)

    def _append(self, pairs: DataFrame, batch_id: int) -> None:
        # Stateful queries run without AQE. Stage the batch and read it back in the lake's session,
        # so AQE can split join partitions skewed by a hot race or driver.
        with scratch_scope():
            staging_dir = create_scratch_folder(self.lake.spark, "pairs")
            pairs.write.mode("append").parquet(staging_dir)
            staged = self.lake.spark.read.schema(pairs.schema).parquet(staging_dir)
            self._log.append(self.with_dimensions(staged), batch_id)
