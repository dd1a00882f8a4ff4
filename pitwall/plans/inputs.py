"""Stage job inputs unchanged from a directory of tables, as objects, raw files or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.warehouse import copy_to_database
from pitwall.scratch import create_scratch_folder
from pitwall.sources.jdbc import Database
from pitwall.sources.lake import Lake
from pitwall.sources.object_store import write_objects
from pitwall.sources.records import filter_data_files
from pitwall.sources.scratch_database import scratch_database


def source_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source objects and add ``size_bytes``, as an object store listing would report it."""
    return Lake(spark, data_dir)["source_objects"].withColumn(
        "size_bytes", F.octet_length("content").cast("long")
    )


def land_source_dataset(spark: SparkSession, data_dir: str, dataset: str) -> str:
    """Land one dataset's files in a new raw zone and return its root path."""
    raw_root = f"{create_scratch_folder(spark, 'landing')}/raw"
    write_objects(filter_data_files(source_objects(spark, data_dir), dataset), raw_root)
    return raw_root


def create_source_database(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Database:
    """Create a scratch database containing unmodified copies of the named tables."""
    lake = Lake(spark, data_dir)
    database = scratch_database(spark, "racing")
    copy_to_database(spark, {name: lake[name] for name in table_names}, database)
    return database
