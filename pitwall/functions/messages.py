"""Lap message serialization: each feed line becomes a base64-encoded JSON object of six strings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitwall.functions.expressions import let
from pitwall.functions.json_text import parse_object
from pitwall.specs import LAP_TIMES

MESSAGE_FIELDS = tuple(LAP_TIMES.columns)

# A quoted string of printable ASCII, excluding double quotes and backslashes.
_PLAIN_STRING_PATTERN = r'"[ !#-\[\]-~]*+"'


def _text_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in fields])


def parse_line(line: Column) -> Column:
    """Parse a CSV line into six verbatim string fields. Empty and missing fields are null."""
    return F.from_csv(line, _text_schema(MESSAGE_FIELDS).toDDL(), {"escape": '"'})


def to_message(fields: Column) -> Column:
    """Serialize a struct to a JSON object, including null fields."""
    return F.to_json(fields, {"ignoreNullFields": "false"})


def parse_message(message: Column, fields: Sequence[str] = MESSAGE_FIELDS) -> Column:
    """Parse the message's ``fields`` as strings, or return null if it is not one JSON object.

    Nearly all messages use the producer's canonical format: exactly these keys, in this order, with
    no escape sequences. A fast path splits those on quotes, which is far cheaper than parsing JSON.
    """

    def extract_fields(parts: Column) -> Column:
        return F.struct(
            *(F.get(parts, 4 * i + 3).alias(name) for i, name in enumerate(fields))
        )

    fields_pattern = ", ?".join(
        f'"{re.escape(name)}": ?{_PLAIN_STRING_PATTERN}' for name in fields
    )
    is_canonical = message.rlike(rf"\A\{{{fields_pattern}\}}\z")
    parsed = parse_object(message, _text_schema(fields))
    return F.when(is_canonical, let(F.split(message, '"'), extract_fields)).otherwise(
        parsed
    )


def to_base64(message: Column) -> Column:
    """Encode UTF-8 text as standard base64, without the line breaks that Spark inserts."""
    return F.replace(F.base64(message.cast("binary")), F.lit("\r\n"))


def from_base64(data: Column) -> Column:
    """Decode ``data`` to bytes, or return null if it is not standard, padded base64."""
    is_standard = (F.octet_length(data) % 4 == 0) & data.rlike(
        r"\A[\p{Alnum}+/]+={0,2}\z"
    )
    return F.when(is_standard, F.unbase64(data))
