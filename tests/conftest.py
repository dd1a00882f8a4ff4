"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from pitwall.operators.ordered import MAX_GROUP_ROWS
from pitwall.registry import all_queries
from pitwall.session import build_session
from tests import awkward_tables
from tests.support import session_settings, write_lake

_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = f"-XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={spark_dir}/derby.log"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.buffer.pageSize": "1m",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield each data directory. For "awkward", a low row limit makes larger groups oversized."""
    conf_overrides = {MAX_GROUP_ROWS: "25"} if request.param == "awkward" else {}
    with session_settings(spark, conf_overrides):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def outcome(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[Callable[[str], pa.Table]]:
    """Yield a function that returns the result of a named query on ``data_dir``.

    Planning dominates the runtime of small queries, so requesting one also prefetches the next few
    listed in the test module's ``QUERY_NAMES``.
    """
    queries = all_queries()
    query_names = list(request.module.QUERY_NAMES)
    futures = {}

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    def get_result(name: str) -> pa.Table:
        index = query_names.index(name)
        for prefetch_name in query_names[index : index + 2 * _CONCURRENT_QUERIES]:
            if prefetch_name not in futures:
                futures[prefetch_name] = pool.submit(run_query, prefetch_name)
        return futures[name].result()

    pool = ThreadPoolExecutor(_CONCURRENT_QUERIES)
    yield get_result
    pool.shutdown(cancel_futures=True)
