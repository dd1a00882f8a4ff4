"""Registry of queries that can be run by name on a directory of tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import pitwall.analytics.queries
import pitwall.models.queries
import pitwall.plans.queries
import pitwall.plans.stages
import pitwall.quality.queries
import pitwall.streaming.queries
import pitwall.streaming.stages

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    pitwall.plans.queries,
    pitwall.streaming.queries,
    pitwall.quality.queries,
    pitwall.analytics.queries,
    pitwall.models.queries,
    pitwall.plans.stages,
    pitwall.streaming.stages,
)


def all_queries() -> dict[str, Query]:
    """Return every ``(spark, data_dir)`` function defined in a query module, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
