"""Strict JSON parsing.

``from_json`` stops reading after the first value, so it accepts arbitrary trailing content.
Here the text is parsed as the first element of ``[<text>,<sentinel>]``. The sentinel holds an
unpredictable random token, so it is the second element only if the text is one complete value.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from pitwall.functions.expressions import let

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "dateFormat": "yyyy-MM-dd",
}
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_VALID_STRINGS_PATTERN = rf'\A(?:[^"]++|{_STRING_PATTERN})*+\z'
_SENTINEL = f"seal_{uuid.uuid4().hex[-15:]}"
_OBJECT_SEAL = f'{{"{_SENTINEL}":"{_SENTINEL}"}}'
_ARRAY_SEAL = f'["{_SENTINEL}"]'


def _parse_single_value(
    text: Column, data_type: DataType, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` and apply ``postprocess``. Null unless it is exactly one ``data_type`` value."""
    is_array = isinstance(data_type, ArrayType)

    def validate_and_unwrap(values: Column) -> Column:
        sentinel = F.get(values, 1)
        token = F.get(sentinel, 0) if is_array else sentinel[_SENTINEL]
        return F.when(token == _SENTINEL, postprocess(F.get(values, 0)))

    wrapped = F.concat(
        F.lit("["), text, F.lit(f",{_ARRAY_SEAL if is_array else _OBJECT_SEAL}]")
    )
    return let(
        F.from_json(wrapped, ArrayType(data_type), _OPTIONS), validate_and_unwrap
    )


def _quote_fractions(text: Column, fields: Iterable[StructField]) -> Column:
    """Quote float literals in string fields; Spark would turn ``19.750`` into ``"19.75"``."""
    key_pattern = "|".join(
        re.escape(f.name) for f in fields if isinstance(f.dataType, StringType)
    )
    if not key_pattern:
        return text
    float_pattern = r"-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)"
    quoted = F.regexp_replace(
        text, rf'("(?:{key_pattern})"\s*:\s*)({float_pattern})', '$1"$2"'
    )
    return F.when(text.rlike(r":\s*+-?\d++[.eE]"), quoted).otherwise(text)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct, or return null if it is not exactly one JSON object.

    Keys match case-sensitively. A missing key or a type mismatch nulls that field only.
    An unquoted number in a string field keeps its original formatting.
    """
    full_schema = StructType([*schema, StructField(_SENTINEL, StringType())])
    value = _parse_single_value(
        _quote_fractions(text, schema),
        full_schema,
        lambda row: row.dropFields(_SENTINEL),
    )
    # Spark treats a malformed string as just a bad field and keeps parsing, so reject those first.
    return F.when(text.rlike(_VALID_STRINGS_PATTERN), value)


def array_elements(text: Column, fields: Iterable[StructField]) -> Column:
    """Return each element as text for :func:`parse_object`, or null if ``text`` is not a JSON array.

    Spark strips the quotes from string elements. Strings that could then be mistaken for objects
    are prefixed with a sentinel before parsing, so their quotes can be restored.
    """

    def restore_quotes(element: Column) -> Column:
        quote = F.when(element.startswith(_SENTINEL), '"').otherwise("")
        return F.concat(quote, F.replace(element, F.lit(_SENTINEL)), quote)

    marked = F.regexp_replace(
        _quote_fractions(text, fields), r'"(?= *+[{\\])', f'"{_SENTINEL}'
    )
    return _parse_single_value(
        marked,
        ArrayType(StringType()),
        lambda elements: F.transform(elements, restore_quotes),
    )


def top_level_keys(text: Column) -> Column:
    """Return the distinct top-level keys, or null if ``text`` is not exactly one JSON object."""
    keys = _parse_single_value(text, MapType(StringType(), StringType()), F.map_keys)
    return F.array_distinct(keys)
