"""Commands for the batch jobs and the named queries."""

from __future__ import annotations

from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pitwall.commands.arguments import DATABASE_ARG_OPTIONS, CommandRegistry
from pitwall.plans.batch import run_batch, run_through_database
from pitwall.plans.catalogue import CATALOGUE, describe_tables, materialize_queries
from pitwall.plans.cleaning import clean_raw_zone
from pitwall.plans.deliveries import DeliveredTable
from pitwall.plans.facts import FACT_SOURCES
from pitwall.plans.incremental_fact import IncrementalFact
from pitwall.plans.landing import land_files
from pitwall.plans.warehouse import (
    WAREHOUSE_QUERIES,
    DatabaseQuery,
    extract_query,
    load_warehouse,
)
from pitwall.quality.keys import enforce_keys
from pitwall.quality.raw_files import schema_drift, validate_files
from pitwall.registry import all_queries
from pitwall.sources.lake import Lake
from pitwall.sources.object_store import read_objects
from pitwall.sources.raw_zone import read_dataset
from pitwall.specs import SPECS, TableSpec


def _resolve_specs(args: Namespace) -> dict[str, TableSpec]:
    return {**SPECS, **{spec.name: spec for spec in args.spec}}


def _parse_database_query(argument: str) -> tuple[str, DatabaseQuery]:
    """Parse ``FILE.sql[:COLUMN]``; COLUMN is an integer partition column for parallel reads."""
    path, _, partition_col = argument.partition(".sql:")
    sql_file = Path(f"{path}.sql" if partition_col else path)
    sql = sql_file.read_text(encoding="utf-8").strip().removesuffix(";")
    return sql_file.stem, DatabaseQuery(sql, partition_col or None)


def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a source folder to TARGET/raw."""
    return land_files(spark, args.source, args.target)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write reports on malformed records and schema drift in raw files."""
    objects = read_objects(spark, args.raw, *SPECS)
    reports = Lake(spark, args.reports)
    reports.replace("schema_drift", schema_drift(objects))
    file_report = reports.replace("files", validate_files(objects, reports))
    return (
        file_report.groupBy("table_name", "status")
        .count()
        .orderBy("table_name", "status")
    )


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean all raw datasets and write them to Parquet tables and, optionally, a database."""
    specs = _resolve_specs(args)
    return clean_raw_zone(
        spark, args.raw, args.processed, args.database, specs, args.skip_unknown
    )


def _warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load the warehouse from SQL files run on the source database (default: the results fact)."""
    load_warehouse(
        spark, args.source, args.warehouse, dict(args.sql) or WAREHOUSE_QUERIES
    )


def _batch(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Land and clean raw data and publish the results fact, optionally via a staging database."""
    folders = (args.source, args.raw, args.processed)
    if not args.database:
        return run_batch(spark, *folders, args.warehouse, _resolve_specs(args))
    if isinstance(args.warehouse, str):
        raise SystemExit("--database needs --warehouse, not --warehouse-folder")
    tables = run_through_database(
        spark, *folders, args.database, args.warehouse, _resolve_specs(args)
    )
    return describe_tables(tables) if tables else None


def _enforce_keys(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish rows that pass unique and foreign key checks, and quarantine the rest."""
    folders = (args.tables, args.published, args.quarantine)
    return enforce_keys(*(Lake(spark, folder) for folder in folders))


def _apply(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a delivery to the table at LOCATION, which is initialized from HISTORY."""
    table = DeliveredTable(
        spark, args.location, SPECS[args.table], args.merge or args.replace
    )
    table.create(Lake(spark, args.history)[args.table])
    objects = read_objects(spark, args.delivery, args.table)
    return table.merge(objects) if args.merge else table.replace(objects)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a delivery to the results fact at LOCATION, which is initialized from HISTORY."""
    fact = IncrementalFact(spark, args.location)
    fact.create(Lake(spark, args.history))
    fact.apply(
        {name: read_dataset(spark, args.delivery, SPECS[name]) for name in FACT_SOURCES}
    )
    return fact.read()


def _derive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Materialize each Spark SQL file as a table of the same name (default: built-in catalogue)."""
    catalogue = {
        file.stem: file.read_text(encoding="utf-8") for file in args.sql
    } or CATALOGUE
    source = Lake(spark, args.tables)
    target = Lake(spark, args.target)
    return describe_tables(
        materialize_queries(catalogue, source, target, args.database)
    )


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL file on a database and write the result to a table named after the file."""
    query = DatabaseQuery(args.sql.read_text(encoding="utf-8"), args.split_by)
    return extract_query(args.database, query, Lake(spark, args.target), args.sql.stem)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    result = all_queries()[args.name](spark, args.tables)
    return (
        Lake(spark, args.output).replace(args.name, result) if args.output else result
    )


def register(commands: CommandRegistry) -> None:
    """Register the batch commands and their arguments."""
    commands.add("land", _land, "source", "target")
    commands.add("audit", _audit, "raw", "reports")

    clean = commands.add("clean", _clean, "raw", "processed")
    clean.add_argument(
        "--skip-unknown", action="store_true", help="skip datasets without a spec"
    )

    warehouse = commands.add("warehouse", _warehouse)
    warehouse.add_argument(
        "sql", type=_parse_database_query, nargs="*", metavar="FILE.sql[:SPLIT_BY]"
    )
    warehouse.add_argument("--source", required=True, **DATABASE_ARG_OPTIONS)
    warehouse.add_argument("--warehouse", required=True, **DATABASE_ARG_OPTIONS)

    batch = commands.add("batch", _batch, "source", "raw", "processed")
    target_group = batch.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--warehouse", **DATABASE_ARG_OPTIONS)
    target_group.add_argument("--warehouse-folder", dest="warehouse", metavar="FOLDER")
    for command in (clean, batch):
        command.add_argument("--database", **DATABASE_ARG_OPTIONS)
        command.add_argument(
            "--spec", type=TableSpec.from_file, action="append", default=[]
        )
    commands.add("enforce-keys", _enforce_keys, "tables", "published", "quarantine")

    apply = commands.add("apply", _apply, "history", "delivery", "location")
    apply.add_argument("table", choices=SPECS)
    mode_group = apply.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--merge", nargs="+", metavar="KEY", help="keep the last row of each key"
    )
    mode_group.add_argument(
        "--replace", nargs="+", metavar="KEY", help="keep all rows of each key"
    )
    commands.add("refresh", _refresh, "history", "delivery", "location")

    derive = commands.add("derive", _derive, "tables", "target")
    derive.add_argument("sql", type=Path, nargs="*")
    derive.add_argument("--database", **DATABASE_ARG_OPTIONS)

    extract = commands.add("extract", _extract, "target")
    extract.add_argument("sql", type=Path)
    extract.add_argument("--database", required=True, **DATABASE_ARG_OPTIONS)
    extract.add_argument(
        "--split-by", help="an integer column by which to read in parallel"
    )

    query = commands.add("query", _query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("tables")
    query.add_argument(
        "--output", help="a folder in which to store the result as a table"
    )
