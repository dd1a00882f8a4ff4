"""Batch jobs exposed as queries over a directory of tables.

Each function runs a job end to end, with its zones and databases in scratch space, and returns the
job's output. The ``source_objects`` table simulates the source object store, one object per row.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pitwall.operators.rows import union_all
from pitwall.plans import facts
from pitwall.plans.deliveries import DeliveredTable, diff_delivery
from pitwall.plans.facts import FACT_SOURCES, LAP_FACT, RESULTS_FACT
from pitwall.plans.incremental_fact import IncrementalFact
from pitwall.plans.inputs import (
    land_source_dataset,
    create_source_database,
    source_objects,
)
from pitwall.scratch import create_scratch_folder
from pitwall.sources import jdbc
from pitwall.sources.lake import Lake
from pitwall.sources.records import parse_objects
from pitwall.sources.scratch_database import scratch_database
from pitwall.specs import SPECS, TableSpec

WEATHER_SPEC_FILE = resources.files("pitwall.plans") / "weather_spec.json"


def _load_weather_spec() -> TableSpec:
    return TableSpec.from_dict(
        json.loads(WEATHER_SPEC_FILE.read_text(encoding="utf-8"))
    )


def fact_races_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the results fact with season, circuit, team, qualifying position and outcome flags."""
    return facts.build_results_fact(Lake(spark, data_dir))


def fact_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the lap fact table with season, circuit, team and stint."""
    marts = Lake(spark, create_scratch_folder(spark, "marts"))
    return marts.replace(LAP_FACT, facts.build_lap_fact(Lake(spark, data_dir)))


def load_warehouse_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load all lap times into a warehouse database via a staging directory."""
    target_db = scratch_database(spark, "warehouse")
    laps_df = Lake(spark, data_dir)["lap_times"]
    jdbc.replace_table_staged(
        laps_df, target_db, "lap_times", create_scratch_folder(spark, "staging")
    )
    return jdbc.read_table(spark, target_db, "lap_times", split_by="milliseconds")


def merge_delivered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered results into the stored table and report each row's merge action."""
    table = DeliveredTable(
        spark, create_scratch_folder(spark, "results"), SPECS["results"], ["result_id"]
    )
    table.create(Lake(spark, data_dir)["results"])
    return table.merge(source_objects(spark, data_dir))


def replace_delivered_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored laps of each delivered race, and leave other races untouched."""
    table = DeliveredTable(
        spark, create_scratch_folder(spark, "laps"), SPECS["lap_times"], ["race_id"]
    )
    table.create(Lake(spark, data_dir)["lap_times"])
    return table.replace(source_objects(spark, data_dir))


def diff_delivered_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which drivers the delivery would insert or update, and which columns would change."""
    delivered_df = parse_objects(source_objects(spark, data_dir), SPECS["drivers"])
    return diff_delivery(Lake(spark, data_dir)["drivers"], delivered_df, "driver_id")


def refresh_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the results fact, then refresh it incrementally from the delivery."""
    fact = IncrementalFact(spark, create_scratch_folder(spark, "fact"))
    fact.create(Lake(spark, data_dir))
    objects_df = source_objects(spark, data_dir)
    fact.apply({name: parse_objects(objects_df, SPECS[name]) for name in FACT_SOURCES})
    return fact.read()
