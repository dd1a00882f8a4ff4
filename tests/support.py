"""Test helpers for writing small tables and comparing results regardless of row order."""

from __future__ import annotations

import base64
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.specs import SPECS
from pitwall.sql_definitions import sql_definition

NOON = datetime(2024, 6, 1, 12, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
_RECORDS = pa.list_(pa.struct({"kinesis": pa.struct({"data": pa.string()})}))
SCHEMAS = {
    **{name: to_arrow_schema(spec.schema) for name, spec in SPECS.items()},
    "source_objects": pa.schema(
        {"object_key": pa.string(), "modified_at": _TIME, "content": pa.binary()}
    ),
    "lap_feed": pa.schema({"line_no": pa.int64(), "line": pa.string()}),
    "lap_deliveries": pa.schema(
        {
            "delivery_id": pa.int64(),
            "sent_at": _TIME,
            "received_at": _TIME,
            "records": _RECORDS,
        }
    ),
}


def append_rows(folder: Path | str, table_name: str, rows: Sequence[dict]) -> None:
    """Append rows to a data lake table as one Parquet file. Omitted columns are null."""
    path = Path(folder) / table_name
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path / ".unfinished"
    )
    (path / ".unfinished").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_lake(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all eleven data lake tables, leaving unspecified tables empty."""
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]))


def make_source_object(key: str, content: str | bytes, minutes: int = 0) -> dict:
    data = content.encode() if isinstance(content, str) else content
    return {
        "object_key": key,
        "modified_at": NOON + timedelta(minutes=minutes),
        "content": data,
    }


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    for key, content in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_delivery_record(message: dict | bytes) -> dict:
    """Build a Kinesis record by base64-encoding a JSON message or raw bytes."""
    payload = json.dumps(message).encode() if isinstance(message, dict) else message
    return {"kinesis": {"data": base64.b64encode(payload).decode()}}


def delivery(
    delivery_id: int, records: list | None, sent: float = 0, delay: float = 1
) -> dict:
    sent_at = NOON + timedelta(seconds=sent)
    return {
        "delivery_id": delivery_id,
        "sent_at": sent_at,
        "received_at": sent_at + timedelta(seconds=delay),
        "records": records,
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the data lake tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / name
            source = f"{path}/*.parquet" if path.is_dir() else f"{path}.parquet"
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, definition_name: str) -> list[dict]:
    return run_sql(data_dir, sql_definition(definition_name)).to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    columns = (column.to_pylist() for column in _as_arrow(result).columns)
    return _sort_rows(zip(*columns, strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(a, b, tolerance) for a, b in pairs
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql_definition(
    actual: DataFrame | pa.Table, data_dir: str, definition_name: str
) -> None:
    """Assert that columns, types and rows match the output of the named SQL definition."""
    actual_table = _as_arrow(actual)
    expected_table = run_sql(data_dir, sql_definition(definition_name))
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"got {_get_column_types(actual_table)}, wanted {_get_column_types(expected_table)}"
    assert_rows_equal(actual_table, collect_sorted_rows(expected_table))


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows read by its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName().startswith("Scan parquet"))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


class ResourceUsage(NamedTuple):
    """Spark job metrics: max memory and shuffle rows per task, total shuffle bytes and input rows."""

    task_bytes: int
    task_rows: int
    shuffled_bytes: int
    rows_read: int


def measure_resource_usage(
    spark: SparkSession, action: Callable[[], object]
) -> ResourceUsage:
    """Run ``action`` and aggregate the metrics of its Spark tasks."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context, tracker, task_metrics = context._jsc.sc(), context.statusTracker(), []
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        stage_tasks = jvm_context.statusStore().taskList(stage_id, 0, 10_000)
        metrics = (
            stage_tasks.apply(index).taskMetrics()
            for index in range(stage_tasks.size())
        )
        task_metrics += [task.get() for task in metrics if task.isDefined()]
    return ResourceUsage(
        max(task.peakExecutionMemory() for task in task_metrics),
        max(task.shuffleReadMetrics().recordsRead() for task in task_metrics),
        sum(task.shuffleWriteMetrics().bytesWritten() for task in task_metrics),
        sum(task.inputMetrics().recordsRead() for task in task_metrics),
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(result: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in result.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[list[str], list[str]]:
        non_float_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_values, [
            f"{value:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-13
        )
    return actual == expected
