"""Individual stages of the batch jobs, exposed as queries over a directory of tables.

Each query runs the same code as the full job but stops after one stage. Use them to debug lost
values or dropped rows, or to test a source or sink in isolation.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import object_keys, outcomes
from pitwall.functions.text import replace_null_marker_with_zero
from pitwall.operators.rows import empty_table, union_all
from pitwall.plans import facts, landing
from pitwall.plans.cleaning import clean_table
from pitwall.plans.inputs import (
    land_source_dataset,
    create_source_database,
    source_objects,
)
from pitwall.plans.warehouse import RACE_PIT_STOPS, load_warehouse
from pitwall.scratch import create_scratch_folder
from pitwall.sources import jdbc, records
from pitwall.sources.lake import Lake, read_tables
from pitwall.sources.raw_zone import SOURCE_KEY, scan_dataset
from pitwall.sources.scratch_database import scratch_database
from pitwall.specs import SPECS


def _scan(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return scan_dataset(
        spark, land_source_dataset(spark, data_dir, dataset), SPECS[dataset]
    )


def _read_results_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return Lake(spark, data_dir)["results"].select("result_id", column)


def derive_raw_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the raw zone key for each source object."""
    object_key = F.col("object_key")
    return source_objects(spark, data_dir).select(
        object_key, object_keys.raw_key(object_key).alias("raw_key")
    )


def filter_directory_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source objects, excluding directory markers."""
    listing = source_objects(spark, data_dir).drop("content")
    return listing.filter(~object_keys.is_folder_marker(F.col("object_key")))


def derive_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the top-level entry and table name for each data file."""
    return landing.label_data_files(
        source_objects(spark, data_dir).select("object_key")
    )


def distinct_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source dataset names."""
    return derive_table_name(spark, data_dir).select("table_name").distinct()


def scan_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the race CSVs with source column names, skipping the header and mapping by position."""
    return _scan(spark, data_dir, "races").drop(SOURCE_KEY)


def scan_csv_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless lap CSVs with source column names."""
    return _scan(spark, data_dir, "lap_times").drop(SOURCE_KEY)


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the constructor JSON Lines files with source column names, ignoring undeclared keys."""
    return _scan(spark, data_dir, "constructors").drop(SOURCE_KEY)


def scan_json_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pit stop JSON files with source column names, one row per array element."""
    return _scan(spark, data_dir, "pit_stops").drop(SOURCE_KEY)


def scan_split_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directory of lap files as one table, including each row's source file."""
    return _scan(spark, data_dir, "lap_times")


def apply_table_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source driver records into the exact columns, order and types in their spec."""
    spec = SPECS["drivers"]
    return records.parse_records(
        records.split_records(source_objects(spark, data_dir), spec), spec
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source qualifying records and rename their fields to the clean column names."""
    return records.parse_objects(source_objects(spark, data_dir), SPECS["qualifying"])


def coerce_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw lap record with its typed columns. Unparseable values become null."""
    return records.parse_objects(
        source_objects(spark, data_dir), SPECS["lap_times"], ["record"]
    )


def clean_table_dual_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned results to both the lake and a database, and return the database table."""
    raw_root = land_source_dataset(spark, data_dir, "results")
    database = scratch_database(spark, "racing")
    clean_table(
        spark,
        SPECS["results"],
        raw_root,
        create_scratch_folder(spark, "processed"),
        database,
    )
    return jdbc.read_table(spark, database, "results", split_by="result_id")


def sink_parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pit stops to a processed zone and read them back."""
    processed = Lake(spark, create_scratch_folder(spark, "processed"))
    return processed.replace("pit_stops", Lake(spark, data_dir)["pit_stops"])


def sink_jdbc_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the races into a database and read them back."""
    database = replace(scratch_database(spark, "racing"), staging_dir=None)
    jdbc.replace_table(Lake(spark, data_dir)["races"], database, "races")
    return jdbc.read_table(spark, database, "races", split_by="race_id")


def sink_warehouse_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the qualifying rows into a warehouse with no bulk loader, then read them."""
    target = replace(scratch_database(spark, "warehouse"), bulk_load=None)
    qualifying = Lake(spark, data_dir)["qualifying"]
    jdbc.replace_table_staged(
        qualifying, target, "qualifying", create_scratch_folder(spark, "staging")
    )
    return jdbc.read_table(spark, target, "qualifying", split_by="qualify_id")


def sink_warehouse_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pit stops to races in a source database, load a warehouse and read the result back."""
    source = create_source_database(spark, data_dir, "pit_stops", "races")
    target = scratch_database(spark, "warehouse")
    load_warehouse(spark, source, target, {"race_pit_stops": RACE_PIT_STOPS})
    return jdbc.read_table(spark, target, "race_pit_stops", RACE_PIT_STOPS.split_by)


def scan_jdbc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push the join of pit stops and races down to a database and read the result in parallel."""
    return RACE_PIT_STOPS.read(
        spark, create_source_database(spark, data_dir, "pit_stops", "races")
    )


def scan_parquet_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the clean tables as views and count the rows in each with SQL."""
    lake = Lake(spark, data_dir)
    view_names = [name for name in lake if name in SPECS]
    session = lake.sql_session(view_names)
    count_sql = (
        "SELECT :name AS view_name, count(*) AS row_count FROM IDENTIFIER(:name)"
    )
    counts = (session.sql(count_sql, args={"name": name}) for name in view_names)
    return union_all(
        [empty_table(spark, "view_name string, row_count bigint"), *counts]
    )


def join_results_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that match a race, with the race's year and circuit."""
    return facts.join_races(*read_tables(spark, data_dir, "results", "races"))


def join_results_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that match a row in the drivers table."""
    return facts.join_drivers(*read_tables(spark, data_dir, "results", "drivers"))


def join_results_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that match a constructor, with the constructor's name."""
    return facts.join_constructors(
        *read_tables(spark, data_dir, "results", "constructors")
    )


def join_races_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the races that match a circuit."""
    return facts.join_circuits(*read_tables(spark, data_dir, "races", "circuits"))


def join_results_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that match a qualifying row, with the qualifying position."""
    return facts.join_qualifying(*read_tables(spark, data_dir, "results", "qualifying"))


def project_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fact table's nine pass-through columns from the joined results."""
    return facts.join_fact_sources(Lake(spark, data_dir)).select(*facts.FACT_ATTRIBUTES)


def replace_null_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the null marker with zero in each result's fastest lap speed string."""
    speeds = _read_results_column(spark, data_dir, "fastest_lap_speed")
    return speeds.withColumn(
        "fastest_lap_speed", replace_null_marker_with_zero(F.col("fastest_lap_speed"))
    )


def cast_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast speeds to numbers. Fails on malformed values, even in rows the fact table excludes."""
    return Lake(spark, data_dir)["results"].select(
        "result_id", facts.fastest_lap_speed()
    )


def flag_pole_and_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag wins from pole position among the results that have a qualifying row."""
    positions = join_results_qualifying(spark, data_dir).select(
        "result_id", "position", "q_position"
    )
    flag = outcomes.has_made_pole_and_won(F.col("position"), F.col("q_position"))
    return positions.withColumn("has_made_pole_and_won", flag)


def flag_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the results where the driver won the race."""
    flag = outcomes.has_won(F.col("position"))
    return _read_results_column(spark, data_dir, "position").withColumn("has_won", flag)


def flag_abandoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the results where the driver abandoned the race."""
    flag = outcomes.has_abandoned(F.col("position"))
    return _read_results_column(spark, data_dir, "position").withColumn(
        "has_abandoned", flag
    )


def flag_finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the results where the driver finished the race."""
    flag = outcomes.has_finished(F.col("position"))
    return _read_results_column(spark, data_dir, "position").withColumn(
        "has_finished", flag
    )
