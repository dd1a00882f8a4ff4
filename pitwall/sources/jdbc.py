"""Relational databases over JDBC: parallel reads, table replacement and staged bulk loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, nullcontext
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from threading import RLock
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import filesystem
from pitwall.scratch import get_scratch_root

_ROWS_PER_REQUEST = "10000"
_INSERT_ATTEMPTS = 3
_HISTOGRAM_BINS = 64

_load_locks: dict[str, RLock] = {}


@dataclass(frozen=True)
class Database:
    """Connection and load settings for one database schema.

    Attributes:
        url: The JDBC URL.
        schema: The schema that contains the tables.
        options: Spark data source options, such as ``user``, ``password`` and ``driver``.
        connections: Maximum number of concurrent connections per read or write.
        connector: The Spark data source used for writes, for warehouses with their own connector.
        staging_dir: If set, all tables are staged in this directory instead of inserted directly.
        bulk_load: SQL template that appends staged CSV to ``{schema}.{table}``,
            such as ``COPY {schema}.{table} FROM '{file}' (FORMAT csv)``. Runs once per
            ``{file}``, or once in total if it references ``{folder}`` instead.
        rename: SQL template that renames ``{schema}.{table}`` to ``{new_name}``.
        finite_floats_only: Store NaN and infinity as null, for databases that do not support them.
        concurrent_loads: Whether tables, and a table's staged files, can be loaded concurrently.
    """

    url: str = field(repr=False)
    schema: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    connector: str = "jdbc"
    staging_dir: str | None = None
    bulk_load: str | None = field(default=None, repr=False)
    rename: str = "ALTER TABLE {schema}.{table} RENAME TO {new_name}"
    finite_floats_only: bool = False
    concurrent_loads: bool = True

    def table(self, name: str) -> str:
        """Validate and return the schema-qualified table name."""
        if not (self.schema.isidentifier() and name.isidentifier()):
            raise ValueError(f"Not a table name: {self.schema}.{name}")
        return f"{self.schema}.{name}"


class _Bin(NamedTuple):
    """A histogram bin: minimum value, maximum value and row count."""

    low: int
    high: int
    rows: int


def read_query(
    spark: SparkSession,
    database: Database,
    query: str,
    split_by: str | None = None,
    split_table: str | None = None,
) -> DataFrame:
    """Push ``query`` down to the database, replacing ``{schema}`` with the schema name.

    If ``split_by`` names an integer result column, the read is range-partitioned on it. Each
    connection fetches one range, which can use an index, and an extra one fetches the nulls.
    Partitions are roughly balanced even when IDs are clustered or have outliers. Pass the column's
    source table as ``split_table`` to avoid running the query just to compute the boundaries.
    """
    subquery = f"({query.replace('{schema}', database.schema)}\n) AS query_result"
    predicates = None
    if split_by:
        source = database.table(split_table) if split_table else subquery
        predicates = _build_partition_predicates(
            spark, database, source, _quote_identifier(split_by)
        )
    properties = {"fetchsize": _ROWS_PER_REQUEST, **database.options}
    return spark.read.jdbc(
        database.url, subquery, predicates=predicates, properties=properties
    )


def read_table(
    spark: SparkSession, database: Database, name: str, split_by: str | None = None
) -> DataFrame:
    """Read a full table. See :func:`read_query` for ``split_by``."""
    return read_query(
        spark, database, f"SELECT * FROM {database.table(name)}", split_by
    )


def count_rows(spark: SparkSession, database: Database, name: str) -> int:
    """Return a table's row count, computed in the database."""
    with _get_load_lock(database), _connect(spark, database) as connection:
        return _fetch_int_rows(
            connection, f"SELECT COUNT(*) FROM {database.table(name)}"
        )[0][0]


def replace_table(rows: DataFrame, database: Database, name: str) -> None:
    """Replace ``<schema>.<name>`` with ``rows``, using the database's staging directory if set.

    The rows are loaded into a separate table that is then swapped in within a single
    transaction, so a failure at any point leaves the existing table intact.
    """
    if database.staging_dir:
        replace_table_staged(rows, database, name)
    else:
        _insert_table(rows, database, _incoming(name))
        _swap_tables(rows.sparkSession, database, name)


def replace_table_staged(
    rows: DataFrame, database: Database, name: str, staging_dir: str | None = None
) -> None:
    """Write ``rows`` to a staging directory, then replace ``<schema>.<name>`` from those files.

    As with :func:`replace_table`, a failure leaves the existing table intact. Each load uses a new
    subdirectory, so files left by an interrupted load are never picked up. ``staging_dir`` defaults
    to ``database.staging_dir``, falling back to the scratch root.
    """
    spark = rows.sparkSession
    staging_table = _incoming(name)
    staging_dir = staging_dir or database.staging_dir or get_scratch_root(spark)
    with filesystem.TemporaryFolder(spark, staging_dir, database.table(name)) as folder:
        if database.bulk_load:
            _bulk_load_table(rows, database, staging_table, folder)
        else:
            rows.write.mode("append").parquet(folder)
            staged = spark.read.schema(rows.schema).parquet(
                filesystem.escape_glob(folder)
            )
            _insert_table(staged, database, staging_table)
    _swap_tables(spark, database, name)


def create_index(
    spark: SparkSession, database: Database, name: str, columns: Sequence[str]
) -> None:
    """Create an index on ``columns`` to support joins or partitioned reads."""
    index_name = "_".join([name, "by", *columns])
    quoted_columns = ", ".join(map(_quote_identifier, columns))
    statement = (
        f"CREATE INDEX {index_name} ON {database.table(name)} ({quoted_columns})"
    )
    with _get_load_lock(database):
        _execute(spark, database, statement)


def _build_partition_predicates(
    spark: SparkSession, database: Database, source: str, column: str
) -> list[str]:
    """Build non-overlapping predicates that together cover every value of ``column``."""
    with _connect(spark, database) as connection:
        bins = _build_histogram(connection, source, column, 4 * database.connections)
    total_rows = sum(bin_.rows for bin_ in bins)
    cumulative_rows = 0
    lower_bounds = {}
    for bin_ in bins:
        lower_bounds.setdefault(
            (cumulative_rows + bin_.rows // 2) * database.connections // total_rows,
            bin_.low,
        )
        cumulative_rows += bin_.rows
    bounds = list(lower_bounds.values())[1:]
    if not bounds:
        return ["1 = 1"]
    inner_ranges = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    )
    return [
        f"{column} < {bounds[0]}",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
        f"{column} IS NULL",
    ]


def _build_histogram(
    connection: JavaObject, source: str, column: str, target_bins: int
) -> list[_Bin]:
    """Return sorted bins, each with a single value or at most ``1 / target_bins`` of the rows.

    The database counts values in equal-width bins, and oversized bins are repeatedly subdivided.
    """

    def fetch_bins(predicate: str, bin_expr: str) -> list[_Bin]:
        subquery = f"SELECT {column} AS v, {bin_expr} AS bin_no FROM {source} WHERE {predicate}"
        query = f"SELECT MIN(v), MAX(v), COUNT(*) FROM ({subquery}) AS binned GROUP BY bin_no"
        return [_Bin(*row) for row in _fetch_int_rows(connection, query)]

    pending_bins, final_bins = fetch_bins(f"{column} IS NOT NULL", "0"), []
    max_bin_rows = sum(bin_.rows for bin_ in pending_bins) / target_bins
    for bin_ in pending_bins:
        sub_bins = []
        if bin_.rows > max_bin_rows and bin_.low < bin_.high:
            width = (bin_.high - bin_.low) // _HISTOGRAM_BINS + 1
            bin_expr = f"FLOOR({column} / {width} - ({bin_.low // width}))"
            sub_bins = fetch_bins(
                f"{column} BETWEEN {bin_.low} AND {bin_.high}", bin_expr
            )
        if len(sub_bins) > 1:
            pending_bins += sub_bins
        else:
            final_bins.append(bin_)
    return sorted(final_bins)


def _fetch_int_rows(connection: JavaObject, query: str) -> list[list[int]]:
    """Run a query and fetch all rows. Intended for small result sets with only integer columns."""
    with closing(connection.createStatement()) as statement:
        result_set = statement.executeQuery(query)
        rows = []
        columns = range(1, result_set.getMetaData().getColumnCount() + 1)
        while result_set.next():
            rows.append([result_set.getLong(column) for column in columns])
    return rows


def _execute(spark: SparkSession, database: Database, statement: str) -> None:
    with _connect(spark, database) as connection:
        connection.createStatement().execute(statement)


def _incoming(name: str) -> str:
    return f"{name}_incoming"


def _get_load_lock(database: Database) -> AbstractContextManager:
    """Return a lock that serializes loads, or a no-op if the database allows concurrent loads."""
    if database.concurrent_loads:
        return nullcontext()
    return _load_locks.setdefault(database.url, RLock())


def _insert_table(rows: DataFrame, database: Database, name: str) -> None:
    """Insert ``rows`` into a new table from the executors and verify the row count.

    Each task commits in one transaction. If its executor is lost just after the commit, Spark
    reruns the task and inserts duplicates, so the load is retried on a count mismatch.
    """
    expected_count = rows.count()
    for _ in range(_INSERT_ATTEMPTS):
        _overwrite(rows, database, name)
        actual_count = count_rows(rows.sparkSession, database, name)
        if actual_count == expected_count:
            return
    raise RuntimeError(
        f"{database.table(name)} holds {actual_count} rows instead of {expected_count}"
    )


def _bulk_load_table(
    rows: DataFrame, database: Database, name: str, folder: str
) -> None:
    """Stage ``rows`` as CSV and bulk load the files, which is several times faster than inserts."""
    rows = _nullify_non_finite(rows, database)
    rows.select(_to_csv_line(rows)).write.mode("append").text(folder)
    _overwrite(rows.filter(F.lit(False)), database, name)
    location = folder.removeprefix("file:").replace("'", "''")
    params = {"schema": database.schema, "table": name, "folder": location}
    files = filesystem.list_visible_children(rows.sparkSession, folder)
    statements = {
        database.bulk_load.format(**params, file=f"{location}/{file}") for file in files
    }
    max_workers = database.connections if database.concurrent_loads else 1
    with _get_load_lock(database), ThreadPoolExecutor(max_workers) as pool:
        list(
            pool.map(partial(_execute, rows.sparkSession, database), sorted(statements))
        )


def _swap_tables(spark: SparkSession, database: Database, name: str) -> None:
    params = {"schema": database.schema, "table": _incoming(name), "new_name": name}
    statements = [database.rename.format(**params)]
    with _get_load_lock(database), _connect(spark, database) as connection:
        if _table_exists(connection, database.table(name)):
            statements.insert(0, f"DROP TABLE {database.table(name)}")
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except Py4JJavaError:
            connection.rollback()
            raise


def _table_exists(connection: JavaObject, table: str) -> bool:
    """Check whether a table exists by querying it, the only method portable across databases."""
    try:
        connection.createStatement().executeQuery(
            f"SELECT 1 FROM {table} WHERE 1 = 0"
        ).close()
    except Py4JJavaError:
        return False
    return True


def _overwrite(rows: DataFrame, database: Database, name: str) -> None:
    options = {
        "batchsize": _ROWS_PER_REQUEST,
        "numPartitions": str(database.connections),
        **database.options,
        "url": database.url,
        "dbtable": database.table(name),
    }
    writer = _nullify_non_finite(rows, database).write.format(database.connector)
    with _get_load_lock(database):
        writer.options(**options).mode("overwrite").save()


def _quote_identifier(column: str) -> str:
    """Quote a column name, since Spark creates columns with quoted, case-sensitive names."""
    return '"' + column.replace('"', '""') + '"'


def _nullify_non_finite(rows: DataFrame, database: Database) -> DataFrame:
    if not database.finite_floats_only:
        return rows
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return rows.withColumns(
        {c: F.when(F.abs(rows[c]) < float("inf"), rows[c]) for c in float_columns}
    )


def _to_csv_line(rows: DataFrame) -> Column:
    """Format a row as CSV for bulk loading: strings are always quoted, nulls are empty fields."""
    field_exprs = (
        (
            f"""'"' || replace(`{name}`, '"', '""') || '"'"""
            if dtype == "string"
            else f"`{name}`"
        )
        for name, dtype in rows.dtypes
    )
    return F.concat_ws(
        ",", *(F.expr(f"coalesce(string({expr}), '')") for expr in field_exprs)
    )


def _connect(spark: SparkSession, database: Database) -> closing[JavaObject]:
    properties = spark._jvm.java.util.Properties()
    for key, value in database.options.items():
        properties.setProperty(key, value)
    return closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    )
