"""Explode and decode deliveries (transport record batches) in batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.messages import MESSAGE_FIELDS, from_base64, parse_message
from pitwall.functions.text import try_parse_digits
from pitwall.operators.rows import (
    all_not_null,
    repartition_across_cores,
    with_column_once,
)
from pitwall.specs import LAP_KEY

# Spark does not preserve row order, so each record carries its stream position.
STREAM_ORDER = ("delivery_id", "record_index")


def explode_records(deliveries: DataFrame) -> DataFrame:
    """Return one row per record with delivery columns, a 0-based ``record_index`` and ``data``."""
    if deliveries.isStreaming:
        # Parallelize the expensive decoding: a micro-batch is often one small file or hot shard.
        deliveries = repartition_across_cores(deliveries, "delivery_id")
    records = deliveries.select(
        "*", F.posexplode("records").alias("record_index", "record")
    )
    return records.select("*", "record.kinesis.*").drop("records", "record")


def decode_records(
    deliveries: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Decode each record into a ``status``, the ``message`` text and its ``fields`` as strings.

    The status is ``ok`` or the decoding step that failed: ``no_data``, ``bad_base64``,
    ``bad_utf8`` or ``bad_json``. Fields are null unless the status is ``ok``.
    """
    return decode_data(explode_records(deliveries), fields)


def decode_data(
    records: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Decode the ``data`` column of already exploded records. See :func:`decode_records`."""
    data = F.col("data")
    payload = F.col("_payload")
    parsed = F.col("_parsed")
    records = with_column_once(records, "_payload", from_base64(data).cast("string"))
    records = records.withColumn("message", F.try_validate_utf8(payload))
    records = with_column_once(
        records, "_parsed", parse_message(F.col("message"), fields)
    )
    status = (
        F.when(parsed.isNotNull(), "ok")
        .when(data.isNull() | (data == ""), "no_data")
        .when(payload.isNull(), "bad_base64")
        .when(F.col("message").isNull(), "bad_utf8")
        .otherwise("bad_json")
    )
    return records.select("*", status.alias("status"), "_parsed.*").drop(
        "_payload", "_parsed"
    )


def typed_laps(deliveries: DataFrame) -> DataFrame:
    """Return decoded records with a numeric race, driver and lap, cast to ``lap_times`` types."""
    numeric_types = {
        "race_id": "bigint",
        "driver_id": "bigint",
        "lap": "int",
        "position": "int",
        "milliseconds": "int",
    }
    return (
        decode_records(deliveries)
        .withColumns(
            {
                name: try_parse_digits(F.col(name), dtype)
                for name, dtype in numeric_types.items()
            }
        )
        .filter(all_not_null(*LAP_KEY))
        .select(*STREAM_ORDER, "sent_at", "received_at", *MESSAGE_FIELDS)
    )
