"""Test landing and cleaning on the local filesystem. All malformed files are synthetic."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest
from pitwall.sources import jdbc
from pitwall.sources.raw_zone import read_dataset, stream_dataset
from pitwall.sources.records import parse_objects
from pitwall.specs import SPECS, Field, FileFormat, TableSpec
from tests.support import (
    assert_rows_equal,
    make_df,
    session_settings,
    make_source_object,
    write_files,
)


def read_folder_contents(folder):
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def make_table_spec(file_format):
    fields = (
        Field("n", "number", "int"),
        Field("t", "text", "any"),
        Field("d", "day", "date"),
    )
    return TableSpec("things", file_format, fields)


NULL_ROW = (None, None, None)
LEAP_DAY = date(2024, 2, 29)
FILE_CASES = {
    "header of any names": (
        FileFormat.CSV_WITH_HEADER,
        "x,y\n1,a,2024-02-29",
        [(1, "a", LEAP_DAY)],
    ),
    "header repeated": (FileFormat.CSV_WITH_HEADER, "n,t\nn,t\n", [(None, "t", None)]),
    "blank header": (
        FileFormat.CSV_WITH_HEADER,
        "\n1\n2",
        [(1, None, None), (2, None, None)],
    ),
    "header as data": (
        FileFormat.CSV,
        "n,t,d\r\n\r\n2\r\n",
        [(None, "t", None), (2, None, None)],
    ),
    "bad cells": (
        FileFormat.CSV,
        '1.5,\\N,2025-02-30,extra\n3000000000," a, ""b"" ",29/02/2024\n,"",',
        [(None, "\\N", None), (None, ' a, "b" ', None), NULL_ROW],
    ),
    "byte order mark": (FileFormat.CSV, "\N{BYTE ORDER MARK}1,a", [(1, "a", None)]),
    "wrong kinds": (
        FileFormat.JSON_LINES,
        '{"n": "7", "t": 19.750, "d": "2024-02-29"}\n\n{"N": 1, "n": 1.5, "t": "\\u00e9&amp;"}',
        [(None, "19.750", LEAP_DAY), (None, "é&amp;", None)],
    ),
    "broken lines": (
        FileFormat.JSON_LINES,
        '{"n": 1\n{"n": 1} x\n[{"n": 1}, {}]\n',
        [NULL_ROW] * 3,
    ),
    "stray elements": (
        FileFormat.JSON_ARRAY,
        '\N{BYTE ORDER MARK}[\n{"n": "\\\\N", "t": 1.50},\n5, null, {"n": 2}\n]',
        [(None, "1.50", None), NULL_ROW, NULL_ROW, (2, None, None)],
    ),
    "lines that close a frame": (
        FileFormat.JSON_LINES,
        '{"n": 1},null] junk\n{"n": 1},{"n": 2}\n{"n": 1}]',
        [NULL_ROW] * 3,
    ),
    "array that closes a frame": (
        FileFormat.JSON_ARRAY,
        '[{"n": 1}],null] junk',
        [NULL_ROW],
    ),
    "objects in strings": (
        FileFormat.JSON_ARRAY,
        r"""["{\"n\": 5}", " \u007b\"n\": 5}", {"t": "{\"n\": \"{\"}"}, {"t": ["{"]}]""",
        [NULL_ROW, NULL_ROW, (None, '{"n": "{"}', None), (None, '["{"]', None)],
    ),
    "array cut off": (FileFormat.JSON_ARRAY, '[{"n": 1}, {"n": 2}', [NULL_ROW]),
    "empty array": (FileFormat.JSON_ARRAY, "[]\n", []),
}


@pytest.mark.parametrize(
    ("layout", "text", "expected"), FILE_CASES.values(), ids=FILE_CASES
)
def test_files_and_source_objects_parse_identically(
    spark, tmp_path, layout, text, expected
):
    root = write_files(tmp_path / "_zone [a]", {"things/part": text})
    assert_rows_equal(read_dataset(spark, root, make_table_spec(layout)), expected)
    objects_df = make_df(
        spark, "source_objects", [make_source_object("things/part", text)]
    )
    assert_rows_equal(parse_objects(objects_df, make_table_spec(layout)), expected)


def test_multi_partition_csv_read_skips_only_the_header(spark, tmp_path):
    root = write_files(tmp_path, {"things.csv": "\n".join(map(str, range(5_001)))})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_dataset(spark, root, make_table_spec(FileFormat.CSV_WITH_HEADER))
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert_rows_equal(df.select("number"), [(n,) for n in range(1, 5_001)])


def test_float_fields_accept_only_decimal_or_scientific_notation(spark, tmp_path):
    spec = TableSpec("things", FileFormat.CSV, (Field("x", "x", "float"),))
    text = "12d\n68F\n0x1p3\nNaN\nInf\n-1.5\n 2e1 \n.5"
    expected = [(None,)] * 5 + [(-1.5,), (20.0,), (0.5,)]
    assert_rows_equal(
        read_dataset(spark, write_files(tmp_path, {"things": text}), spec), expected
    )
    objects_df = make_df(spark, "source_objects", [make_source_object("things", text)])
    assert_rows_equal(parse_objects(objects_df, spec), expected)


@pytest.mark.parametrize("key", ["things/deep/a.csv._COPYING_", "things._COPYING_"])
def test_file_ignored_by_spark_is_read_in_batch_and_rejected_in_streaming(
    spark, tmp_path, key
):
    root = write_files(
        tmp_path, {key: "1", "things/b.csv": "2", "things/.c._COPYING_": "3"}
    )
    assert_rows_equal(
        read_dataset(spark, root, make_table_spec(FileFormat.CSV)).select("number"),
        [(1,), (2,)],
    )
    with pytest.raises(ValueError, match=f"cannot see 1 file.* such as .*/{key}"):
        stream_dataset(spark, root, make_table_spec(FileFormat.CSV))


def test_fastest_lap_is_read_from_either_field_name(spark, tmp_path):
    lines = '{"fastesLap":1,"fastestLap":9}\n{"fastestLap":2}\n{"fastesLap":"x","fastestLap":3}'
    results_df = read_dataset(
        spark, write_files(tmp_path, {"results.json": lines}), SPECS["results"]
    )
    assert_rows_equal(results_df.select("fastest_lap"), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    "fields",
    [
        (),
        (Field("a", "same", "int"), Field("b", "Same", "int")),
        (Field("a", "b", "int", also_spelled=("c",)),),
    ],
)
def test_invalid_table_spec_raises(fields):
    with pytest.raises(ValueError, match="Spec things"):
        TableSpec("things", FileFormat.CSV, fields)
