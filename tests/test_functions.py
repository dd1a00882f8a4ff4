"""Test column expressions against known results. All malformed input is synthetic."""

from __future__ import annotations

import base64
import json
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitwall.functions import messages, object_keys, text
from pitwall.functions.json_text import top_level_keys
from tests.support import session_settings


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(list(enumerate(values)), "place int, value string")
    results = df.select("place", column_fn(F.col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row.place)]


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases), strict=True)) == cases


def speed(value):
    return text.parse_double_strict(text.replace_null_marker_with_zero(value), "speed")


def test_lap_time_ms_parses_only_valid_formats(spark):
    valid_cases = {"1:23.456": 83_456, "99:59.999": 5_999_999, "1:02:03.004": 3_723_004}
    valid_cases[" 0:00.000 "] = 0
    invalid_inputs = [
        "1:60.000",
        "1:60:00.000",
        "100:00.000",
        "1:2.345",
        "1:23,456",
        "1:23.4567",
    ]
    invalid_inputs += [
        "23.456",
        "1:23.456\n",
        "\t1:23.456",
        "-1:23.456",
        "\\N",
        "",
        None,
    ]
    assert_maps(spark, text.lap_time_ms, valid_cases | dict.fromkeys(invalid_inputs))


def test_speed_maps_null_marker_to_zero_and_preserves_null(spark):
    cases = {"218.3": 218.3, " 2e2 ": 200.0, "\\N": 0.0, "1\\N": 10.0, None: None}
    assert_maps(spark, speed, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("junk", ["fast", "", "NaN", "12d"])
def test_non_numeric_speed_raises(spark, ansi, junk):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="speed is not a number"):
            evaluate(spark, speed, [junk])


def test_positive_decimal(spark):
    cases = {" 218.3 ": 218.3, "7": 7.0} | dict.fromkeys(
        ["0.0", "-1", "\\N", "Infinity", "1d", ""]
    )
    assert_maps(spark, text.positive_decimal, cases)


def test_try_parse_digits(spark):
    invalid_inputs = ["2147483648", "+1", "-1", " 1", "1\n", "1.0", "١", "", None]
    cases = {"007": 7, "2147483647": 2**31 - 1} | dict.fromkeys(invalid_inputs)
    assert_maps(spark, lambda value: text.try_parse_digits(value, "int"), cases)


def test_extracts_dataset_name_from_object_key(spark):
    def get_dataset_name(key):
        return F.when(object_keys.is_data_file(key), object_keys.dataset_name(key))

    cases = {
        "races.csv": "races",
        "drivers.json/a.b/c_d.json": "drivers",
        "Old maps": "Old maps",
    }
    cases |= dict.fromkeys(
        ["laps/", ".index", "laps/_temporary/0/a.csv", "laps/.a.csv.crc"]
    )
    assert_maps(spark, get_dataset_name, cases)


def test_base64_round_trip_of_long_unicode_text(spark):
    texts = ["é😀" * 5_000, "a", "ab", "abc"]
    encoded = evaluate(spark, messages.to_base64, texts)
    assert encoded == [base64.b64encode(value.encode()).decode() for value in texts]
    assert [
        raw.decode() for raw in evaluate(spark, messages.from_base64, encoded)
    ] == texts


def test_parse_message_preserves_unquoted_number_format(spark):
    message = (
        '{"lap": 7, "time" : 19.750, "position": -1E3, "remark": "\\"time\\": 1.50"}'
    )
    (parsed,) = evaluate(spark, messages.parse_message, [message])
    assert (parsed.lap, parsed.time, parsed.position) == ("7", "19.750", "-1E3")


def test_parsing_matches_stdlib_json_on_fuzzed_messages(spark):
    rng = Random(3)
    valid_message = json.dumps(
        dict(zip(messages.MESSAGE_FIELDS, ["1", "22", "", "4", "1:30.5", "9"]))
    )
    fuzzed_messages = []
    for _ in range(4_000):
        characters = list(valid_message)
        for _ in range(rng.randint(0, 2)):
            offset = rng.randrange(len(characters) + 1)
            num_replaced = rng.choice([0, 1, 1, 30])
            characters[offset : offset + num_replaced] = rng.choice('"\\{}[],: é\t1')
        fuzzed_messages.append("".join(characters))

    fields = evaluate(spark, messages.parse_message, fuzzed_messages)
    keys = evaluate(spark, top_level_keys, fuzzed_messages)
    for message, actual_fields, actual_keys in zip(
        fuzzed_messages, fields, keys, strict=True
    ):
        try:
            expected = json.loads(message, parse_int=str)
        except ValueError:
            assert (actual_fields, actual_keys) == (None, None), message
        else:
            assert actual_keys == list(expected), message
            assert actual_fields == tuple(
                map(expected.get, messages.MESSAGE_FIELDS)
            ), message
