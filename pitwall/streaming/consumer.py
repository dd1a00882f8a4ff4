"""Consumer that stores the latest message for each lap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions.messages import MESSAGE_FIELDS, to_base64
from pitwall.scratch import materialize
from pitwall.sources.versioned import KeyedTable
from pitwall.specs import LAP_KEY
from pitwall.streaming import runtime
from pitwall.streaming.deliveries import STREAM_ORDER, decode_data, decode_records
from pitwall.streaming.producer import to_deliveries

_AFTER_FAILURE = "after_failure"


class LapStore:
    """A keyed table of messages, where a later message overwrites the entire row for its key.

    Fields remain strings, and ``message`` holds the full JSON object with any extra keys. Each row
    stores its stream position, so deliveries can be replayed or arrive out of order.

    Attributes:
        table: The latest message for each key.
        unstored: Dead-letter table with each record's raw data and ``reason``: a decoding status,
            ``missing_key``, or ``after_failure`` for a valid record that follows an invalid one
            in the same delivery.
    """

    def __init__(
        self, spark: SparkSession, location: str, key: Sequence[str] = LAP_KEY
    ) -> None:
        self.location = location
        self.fields = list(dict.fromkeys([*MESSAGE_FIELDS, *key]))
        order_ddl = "delivery_id bigint, record_index int"
        fields_ddl = ", ".join(f"`{name}` string" for name in [*self.fields, "message"])
        self.table = KeyedTable(
            spark, f"{location}/laps", f"{fields_ddl}, {order_ddl}", key
        )
        self.unstored = KeyedTable(
            spark,
            f"{location}/unstored",
            f"{order_ddl}, reason string, data string",
            STREAM_ORDER,
        )

    def start(
        self, deliveries: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of deliveries, dead-lettering each from its first invalid record on."""

        def process_batch(records: DataFrame, batch_id: int) -> None:
            # Populate the cache first, or both sides of the failures join would decode the batch.
            records.count()
            self._store(_mark_records_after_failure(records))

        return runtime.for_each_batch(
            self._decode(deliveries), process_batch, self.location, interval
        )

    def start_from_messages(
        self, messages: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume producer messages as deliveries. An invalid message does not fail the others."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            records = self._decode(to_deliveries(batch))
            # Unlike the record's array index, this offset is independent of micro-batch boundaries.
            offset = F.col("line_no") - F.col("delivery_id")
            with runtime.cached(
                records.withColumn("record_index", offset)
            ) as reindexed:
                self._store(reindexed)

        return (
            runtime.create_stream_writer(messages, self.location, interval)
            .foreachBatch(process_batch)
            .start()
        )

    def read(self) -> DataFrame:
        """Return the fields of the latest message for each key."""
        return self.table.read().select(*self.fields)

    def replay(self) -> DataFrame:
        """Upsert the valid dead-lettered records from failed deliveries. Stop the consumer first.

        Records keep their stream position, so they never overwrite newer ones. Invalid records stay
        in ``unstored``, and valid ones are removed only after the upsert, so an interrupted replay
        is safe to retry. Returns the table with each row's stream position and ``outcome``:
        ``added``, ``replaced`` or ``kept``.
        """
        version = self.table.next_version
        key = self.table.key
        pending = self.unstored.read().filter(F.col("reason") == _AFTER_FAILURE)
        with runtime.cached(decode_data(pending, self.fields)) as recovered:
            # Recovered keys can span the whole table, so the upsert and outcomes share one lookup.
            existing = self.table.lookup(recovered.select(*key), before=version)
            existing = materialize(existing, "stored-laps")
            self.table.upsert(version, recovered, STREAM_ORDER, existing)
            self.unstored.commit(
                self.unstored.next_version, pending.limit(0), clear=recovered
            )

        position = F.struct(*STREAM_ORDER)
        written_keys = self.table.keys_written(since=version)
        old_positions = existing.select(*key, position.alias("_old_place"))
        changes = written_keys.join(old_positions, key, "left").withColumn(
            "_touched", F.lit(True)
        )
        outcome = (
            F.when(F.isnull("_touched") | (F.col("_old_place") == position), "kept")
            .when(F.isnull("_old_place"), "added")
            .otherwise("replaced")
        )
        replayed = self.table.read().join(changes, key, "left")
        return replayed.select(*self.fields, *STREAM_ORDER, outcome.alias("outcome"))

    def failed_deliveries(self) -> DataFrame:
        """Return the first failure's index and reason, and the dead-letter count, per delivery."""
        return (
            self.unstored.read()
            .groupBy("delivery_id")
            .agg(
                F.min("record_index").alias("failed_at"),
                F.min_by("reason", "record_index").alias("reason"),
                F.count("*").alias("unstored_records"),
            )
        )

    def _decode(self, deliveries: DataFrame) -> DataFrame:
        # Keeping all raw data would double the cached batch size, and messages can be re-encoded.
        undecoded = F.when(F.isnull("message"), F.col("data"))
        records = decode_records(deliveries, self.fields)
        return records.withColumns({"reason": self._fault(), "data": undecoded})

    def _fault(self) -> Column:
        reason = F.when(F.col("status") != "ok", F.col("status"))
        for name in self.table.key:
            reason = reason.when(
                F.col(name).isNull() | (F.col(name) == ""), "missing_key"
            )
        return reason

    def _store(self, records: DataFrame) -> None:
        """Dead-letter rejected records and upsert the rest.

        Both writes are idempotent, so they need no batch id and can be interleaved with replays.
        """
        is_valid = F.col("reason").isNull()
        data = F.coalesce("data", to_base64(F.col("message")))
        rejected = records.filter(~is_valid).withColumn("data", data)
        self.unstored.commit(self.unstored.next_version, rejected)
        self.table.upsert(
            self.table.next_version, records.filter(is_valid), STREAM_ORDER
        )


def _mark_records_after_failure(records: DataFrame) -> DataFrame:
    reason = F.col("reason")
    failures = (
        records.filter(reason.isNotNull())
        .groupBy("delivery_id")
        .agg(F.min("record_index").alias("failed_at"))
    )
    is_after_failure = F.col("record_index") > F.col("failed_at")
    return records.join(failures, "delivery_id", "left").withColumn(
        "reason", F.coalesce(reason, F.when(is_after_failure, _AFTER_FAILURE))
    )
