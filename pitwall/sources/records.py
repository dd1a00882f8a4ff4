"""Split raw file text into records and parse them into typed, renamed rows.

Parsing is permissive: every record produces a row, and values that fail to parse become null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructType

from pitwall.functions.json_text import array_elements, parse_object
from pitwall.functions.object_keys import dataset_name, is_data_file
from pitwall.functions.text import is_blank, try_parse_float
from pitwall.operators.rows import rename, with_column_once
from pitwall.specs import Field, FileFormat, TableSpec

# Quotes are escaped by doubling, so the backslash in \N is preserved.
_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "dateFormat": "yyyy-MM-dd"}

# Line offset column, present when rows are file splits: the number of lines in preceding splits.
LINES_BEFORE = "lines_before"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def filter_data_files(objects: DataFrame, *datasets: str) -> DataFrame:
    """Filter the objects to the data files of the given datasets."""
    key = F.col("object_key")
    # The prefix filter is logically redundant, but it enables Parquet row group pruning.
    has_prefix = reduce(or_, (key.startswith(name) for name in datasets))
    return objects.filter(
        has_prefix & dataset_name(key).isin(*datasets) & is_data_file(key)
    )


def strip_byte_order_mark(text: Column) -> Column:
    """Strip the leading byte order mark (BOM) that some editors add."""
    return F.ltrim(text, F.lit(_BYTE_ORDER_MARK))


def split_texts(
    texts: DataFrame, file_format: Column, specs: Sequence[TableSpec]
) -> DataFrame:
    """Explode each file's ``text`` into one ``record`` per non-blank line or array element.

    ``record_no`` is the record's position in its file. A file that should be a JSON array but is
    not becomes a single record, flagged with ``is_whole_file``.
    """
    text = F.col("text")
    elements = F.col("elements")
    record = F.col("record")
    is_array = file_format == FileFormat.JSON_ARRAY.value
    fields = [field for spec in specs for field in spec.source_schema]
    files = with_column_once(
        texts.filter(~is_blank(text)),
        "elements",
        F.when(is_array, array_elements(text, fields)),
    )
    lines = F.split(text, r"\r\n?|\n")
    raw_records = F.when(is_array, F.coalesce(elements, F.array(text))).otherwise(lines)
    is_header = (file_format == FileFormat.CSV_WITH_HEADER.value) & (
        F.col("record_no") == 0
    )
    line_offset = (
        F.col(LINES_BEFORE) if LINES_BEFORE in texts.columns else F.lit(0).cast("long")
    )
    return (
        files.withColumn("is_whole_file", is_array & elements.isNull())
        .select("*", F.posexplode(raw_records).alias("record_no", "record"))
        .withColumn("record_no", line_offset + F.col("record_no"))
        .drop("text", "elements", LINES_BEFORE)
        .filter(is_array | ~(is_header | is_blank(record)))
        .fillna({"record": "null"})
    )


def split_records(objects: DataFrame, *specs: TableSpec) -> DataFrame:
    """Split the datasets' objects into records in a single scan; see :func:`split_texts`."""
    dataset = dataset_name(F.col("object_key"))
    file_format = F.lit(specs[0].layout.value)
    for spec in specs[1:]:
        file_format = F.when(dataset == spec.name, spec.layout.value).otherwise(
            file_format
        )
    texts = filter_data_files(objects, *(spec.name for spec in specs)).withColumns(
        {
            "table_name": dataset,
            "layout": file_format,
            "text": strip_byte_order_mark(F.col("content").cast("string")),
        }
    )
    return split_texts(texts.drop("content"), F.col("layout"), specs).drop("layout")


def parse_records(
    records: DataFrame, spec: TableSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``record`` into the spec's typed source fields, passing ``keep_cols`` through."""
    record, values = F.col("record"), F.col("_values")
    # Spark's CSV parser accepts text like 12d as a float, so read float columns as strings first.
    floats = [
        f.source
        for f in spec.fields
        if spec.layout.is_csv and f.data_type == FloatType()
    ]

    def extract_field(field: Field) -> Column:
        value = F.coalesce(*(values[key] for key in field.spellings))
        return (try_parse_float(value) if field.source in floats else value).alias(
            field.source
        )

    if spec.layout.is_csv:
        schema = StructType()
        for field in spec.fields:
            schema.add(
                field.source,
                StringType() if field.source in floats else field.data_type,
            )
        parsed = F.from_csv(record, schema.toDDL(), _CSV_OPTIONS)
    else:
        parsed = parse_object(record, spec.source_schema)
    return with_column_once(records, "_values", parsed).select(
        *keep_cols, *map(extract_field, spec.fields)
    )


def parse_objects(
    objects: DataFrame, spec: TableSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse a dataset's clean rows directly from the ``content`` column of ``objects``.

    ``keep_cols`` may include ``record_no`` and columns of ``objects`` to track row lineage.
    """
    return rename(
        parse_records(split_records(objects, spec), spec, keep_cols), spec.renames
    )
