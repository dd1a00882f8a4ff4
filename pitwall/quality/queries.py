"""Data quality reports, exposed as queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.quality import consistency, keys
from pitwall.scratch import create_scratch_folder
from pitwall.sources.lake import Lake, read_tables


def enforce_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables with unique keys and valid foreign keys, and quarantine the rejected rows."""
    published, quarantine = (
        Lake(spark, create_scratch_folder(spark, label)) for label in ("sound", "aside")
    )
    return keys.enforce_keys(Lake(spark, data_dir), published, quarantine)


def fact_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each result is dropped, kept or duplicated by the fact table joins."""
    return consistency.audit_fact_joins(Lake(spark, data_dir))


def check_lap_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps whose time string and milliseconds disagree, with a suggested correction."""
    return consistency.find_lap_time_mismatches(
        *read_tables(spark, data_dir, "lap_times")
    )


def reconcile_results_with_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile official lap counts and race times with the recorded laps."""
    return consistency.compare_results_with_laps(
        *read_tables(spark, data_dir, "results", "lap_times")
    )


def reconcile_stream_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stream with the batch table to find missing, extra and mismatched laps."""
    deliveries, lap_times = read_tables(spark, data_dir, "lap_deliveries", "lap_times")
    return consistency.compare_stream_with_batch(deliveries, lap_times)
