"""Consistency checks for lap time formats, fact joins, results vs. laps and stream vs. batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.entities import deduplicate_entries, timed_laps
from pitwall.functions.text import lap_time_ms, format_lap_time
from pitwall.operators.joins import join_skewed
from pitwall.operators.rows import all_not_null, latest_per_key
from pitwall.scratch import materialize
from pitwall.sources.lake import Tables
from pitwall.specs import ENTRY_KEY, LAP_KEY
from pitwall.streaming.deliveries import STREAM_ORDER, typed_laps


def find_lap_time_mismatches(lap_times: DataFrame) -> DataFrame:
    """Return laps whose time string and milliseconds disagree, with a repaired value if any."""
    reported_ms = F.col("milliseconds")
    parsed_ms = F.col("parsed_ms")
    issue = (
        F.when(reported_ms.isNull() | (reported_ms <= 0), "bad_milliseconds")
        .when(parsed_ms.isNull(), "unreadable_text")
        .otherwise("mismatch")
    )
    is_valid = F.coalesce((reported_ms > 0) & (reported_ms == parsed_ms), F.lit(False))
    # Pre-filter by formatting the milliseconds: it is cheaper than parsing, and few rows differ.
    candidates = lap_times.filter(
        ~(F.col("time") == format_lap_time(reported_ms)).eqNullSafe(True)
    )
    return (
        candidates.select(
            *LAP_KEY, "time", reported_ms, lap_time_ms(F.col("time")).alias("parsed_ms")
        )
        .filter(~is_valid)
        .withColumn("issue", issue)
        .withColumn(
            "repaired_ms",
            F.when(reported_ms > 0, reported_ms).when(parsed_ms > 0, parsed_ms),
        )
    )


def audit_fact_joins(tables: Tables) -> DataFrame:
    """Report how many fact rows each result produces and, if none, which join drops it.

    Multiplies per-key match counts to avoid building the fact table.
    """

    def count_by_key(table_name: str, *key_columns: str) -> DataFrame:
        return (
            tables[table_name].groupBy(*key_columns).agg(F.count("*").alias(table_name))
        )

    race_counts = (
        join_skewed(
            tables["races"],
            count_by_key("circuits", "circuit_id"),
            ["circuit_id"],
            "left",
        )
        .groupBy("race_id")
        .agg(F.count("*").alias("races"), F.sum("circuits").alias("circuits"))
    )
    result_key = ["result_id", *ENTRY_KEY, "constructor_id"]
    joined = join_skewed(
        count_by_key("results", *result_key), race_counts, ["race_id"], "left"
    )
    for table_name, join_keys in (
        ("drivers", ["driver_id"]),
        ("constructors", ["constructor_id"]),
        ("qualifying", ENTRY_KEY),
    ):
        joined = join_skewed(
            joined, count_by_key(table_name, *join_keys), join_keys, "left"
        )

    fanout = (
        F.col("circuits")
        * F.col("drivers")
        * F.col("constructors")
        * F.col("qualifying")
    )
    verdict = (
        F.when(F.isnull("races"), "no_race")
        .when(F.isnull("drivers"), "no_driver")
        .when(F.isnull("constructors"), "no_constructor")
        .when(F.isnull("circuits"), "no_circuit")
        .when(F.isnull("qualifying"), "no_qualifying")
        .when(fanout > 1, "multiplied")
        .otherwise("ok")
    )
    return joined.select(
        *result_key,
        F.col("results").alias("result_rows"),
        F.coalesce(F.col("results") * fanout, F.lit(0)).alias("fact_rows"),
        verdict.alias("verdict"),
    )


def compare_results_with_laps(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Reconcile each entry's official lap count and race time with its timed laps."""
    official = deduplicate_entries(results, "laps", "milliseconds").select(
        *ENTRY_KEY,
        F.lit(True).alias("has_result"),
        F.col("laps").alias("official_laps"),
        F.col("milliseconds").alias("official_ms"),
    )
    lap_totals = (
        timed_laps(lap_times)
        .groupBy(*ENTRY_KEY)
        .agg(F.count("*").alias("timed_laps"), F.sum("milliseconds").alias("timed_ms"))
    )
    status = (
        F.when(F.isnull("has_result"), "no_result")
        .when(F.isnull("official_laps"), "laps_unknown")
        .when(F.col("official_laps") != F.col("timed_laps"), "laps_differ")
        .when(F.col("official_ms") != F.col("timed_ms"), "time_differs")
        .otherwise("ok")
    )
    joined = official.join(lap_totals, list(ENTRY_KEY), "full").fillna(
        {"timed_laps": 0}
    )
    return joined.select(
        *ENTRY_KEY,
        "official_laps",
        "timed_laps",
        "official_ms",
        "timed_ms",
        status.alias("status"),
    )


def compare_stream_with_batch(deliveries: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Count the matching, differing, stream-only and batch-only laps for each streamed entry."""
    columns = [*LAP_KEY, "position", "milliseconds"]
    records = typed_laps(deliveries).select(*columns, *STREAM_ORDER)
    latest = latest_per_key(records, LAP_KEY, STREAM_ORDER).select(*columns)
    stream_laps = materialize(latest, "streamed-laps")
    stream_entries = stream_laps.select(*ENTRY_KEY).distinct()
    batch_laps = join_skewed(lap_times, stream_entries, ENTRY_KEY, "left_semi")

    # Union instead of joining, so partial aggregation collapses any duplicate laps early.
    combined = stream_laps.withColumn("is_streamed", F.lit(True)).union(
        batch_laps.filter(all_not_null("lap")).select(*columns, F.lit(False))
    )
    in_stream = F.col("in_stream")
    in_batch = F.col("in_batch")
    lap_flags = (
        combined.groupBy(*columns)
        .agg(
            F.bool_or("is_streamed").alias("in_stream"),
            F.bool_or(~F.col("is_streamed")).alias("in_batch"),
        )
        .groupBy(*LAP_KEY)
        .agg(
            F.bool_or(in_stream & in_batch).alias("matches"),
            F.bool_or(in_stream).alias("in_stream"),
            F.bool_or(in_batch).alias("in_batch"),
        )
    )
    return lap_flags.groupBy(*ENTRY_KEY).agg(
        F.count_if("matches").alias("matching_laps"),
        F.count_if(in_stream & in_batch & ~F.col("matches")).alias("differing_laps"),
        F.count_if(~in_batch).alias("stream_only_laps"),
        F.count_if(~in_stream).alias("batch_only_laps"),
    )
