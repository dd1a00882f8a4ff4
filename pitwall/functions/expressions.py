"""Building blocks for other expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once and only if this expression is reached."""
    return F.get(F.transform(F.array(value), body), 0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def collect_sorted(value: Column | str) -> Column:
    """Aggregate a group's non-null values into an ascending array. For bounded groups only."""
    return F.sort_array(F.collect_list(value))


def median_of_sorted(sorted_array: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two values if its size is even.

    On small groups ``median_of_sorted(collect_sorted(x))`` takes about half the time of Spark's
    ``median``.
    """
    size = F.size(sorted_array)
    lower, upper = (
        F.get(sorted_array, F.shiftright(index, 1)) for index in (size - 1, size)
    )
    return (lower.cast("double") + upper) / 2
