"""Parsing and formatting of numbers and durations in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source's marker for a missing value. Cleaning preserves it in string columns.
NULL_MARKER = "\\N"

_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
# Stricter than Spark's cast, which also accepts Java formats such as 12d, 0x1p3 and NaN.
NUMBER_PATTERN = rf"\A{_DECIMAL_PATTERN}([eE][+-]?[0-9]+)?\z"
_LAP_TIME_PATTERN = r"\A[0-9]{1,2}(:[0-5][0-9]){1,2}\.[0-9]{3}\z"


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def try_parse_digits(text: Column, data_type: str) -> Column:
    """Parse ``text`` as an integer. Return null unless it is all digits and fits ``data_type``."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def try_parse_float(text: Column) -> Column:
    """Parse ``text`` as a float, ignoring surrounding spaces. Return null if it is not numeric."""
    return F.when(F.trim(text).rlike(NUMBER_PATTERN), text.try_cast("float"))


def positive_decimal(text: Column) -> Column:
    """Parse ``text`` as a double. Return null unless it is a positive decimal number."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    return F.when(trimmed.rlike(rf"\A{_DECIMAL_PATTERN}\z") & (number > 0), number)


def replace_null_marker_with_zero(text: Column) -> Column:
    """Replace each null marker with ``0``. Actual nulls are preserved."""
    return F.replace(text, F.lit(NULL_MARKER), F.lit("0"))


def parse_double_strict(text: Column, field_name: str) -> Column:
    """Parse ``text`` as a double. Non-null, non-numeric input fails the job regardless of ANSI mode."""
    trimmed = F.trim(text)
    error = F.raise_error(
        F.concat(F.lit(f"{field_name} is not a number: '"), text, F.lit("'"))
    )
    return F.when(~trimmed.rlike(NUMBER_PATTERN), error).otherwise(
        trimmed.cast("double")
    )


def lap_time_ms(text: Column) -> Column:
    """Trim and parse ``m:ss.fff`` or ``h:mm:ss.fff`` into milliseconds. Return null if invalid."""
    trimmed = F.trim(text)
    # Removing the separators leaves an integer of the form hhmmssfff.
    digits = F.replace(F.replace(trimmed, F.lit(":")), F.lit(".")).try_cast("int")
    hours = F.floor(digits / 10_000_000)
    minutes = F.floor(digits / 100_000) % 100
    milliseconds = (hours * 60 + minutes) * 60_000 + digits % 100_000
    return F.when(trimmed.rlike(_LAP_TIME_PATTERN), milliseconds.cast("int"))


def format_lap_time(milliseconds: Column) -> Column:
    """Format a duration as ``m:ss.fff``. Return null unless it is positive and under an hour."""

    def format_part(unit_ms: int, modulus: int) -> Column:
        return (F.floor(milliseconds / unit_ms) % modulus).cast("string")

    minutes = format_part(60_000, 60)
    seconds = F.lpad(format_part(1_000, 60), 2, "0")
    text = F.concat(
        minutes, F.lit(":"), seconds, F.lit("."), F.lpad(format_part(1, 1_000), 3, "0")
    )
    return F.when(milliseconds.between(1, 3_599_999), text)
