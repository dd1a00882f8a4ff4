"""Teammate head-to-head comparisons and teammate graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.squads import (
    SQUAD_KEY,
    in_small_squad,
    build_teammate_pairs,
    with_squad_size,
)
from pitwall.entities import deduplicate_entries
from pitwall.operators.graph import connected_components, bfs_through_groups
from pitwall.operators.joins import join_skewed
from pitwall.operators.ordered import count_before, with_running_aggregates
from pitwall.operators.rows import all_not_null, min_per_key, union_all
from pitwall.scratch import materialize
from pitwall.specs import ENTRY_KEY


def compute_head_to_head(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Count shared races and head-to-head qualifying and race wins for each pair of teammates."""
    qualifying_positions = deduplicate_entries(
        qualifying, "position"
    ).withColumnRenamed("position", "qualified")
    starts = deduplicate_entries(results, "constructor_id", "position_order")
    members = starts.withColumnRenamed("position_order", "finished").join(
        qualifying_positions, list(ENTRY_KEY), "left"
    )
    ahead_counts = (
        F.count_if(F.col(f"{side}.{metric}") < F.col(f"{other}.{metric}")).alias(
            f"{side}_{metric}_ahead"
        )
        for metric in ("finished", "qualified")
        for side, other in ("ab", "ba")
    )
    return (
        build_teammate_pairs(with_squad_size(members))
        .filter(F.col("a.driver_id") < F.col("b.driver_id"))
        .groupBy(
            F.col("a.driver_id").alias("driver_a"),
            F.col("b.driver_id").alias("driver_b"),
        )
        .agg(F.count("*").alias("races"), *ahead_counts)
    )


def find_teammate_components(results: DataFrame) -> DataFrame:
    """Return each driver's connected component in the teammate graph and teammate count."""
    members = _get_squad_members(results)
    # Linking each member to the squad's minimum ID gives the same components as linking all pairs.
    edges = _with_id_range(members).select("driver_id", "least_id").toDF("a", "b")
    labels = connected_components(edges).withColumnRenamed("node", "driver_id")

    drivers = min_per_key(results, ["driver_id"]).join(labels, "driver_id", "left")
    drivers = drivers.withColumn("component", F.coalesce("component", "driver_id"))
    drivers = materialize(drivers, "groups")
    components = drivers.groupBy("component").agg(
        F.min("driver_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        join_skewed(drivers, components, ["component"])
        .join(_count_teammates(members), "driver_id", "left")
        .select("driver_id", "group_id", "group_size", "teammates")
        .fillna({"teammates": 0})
    )


def compute_degrees_of_separation(results: DataFrame) -> DataFrame:
    """Compute distances in the teammate graph from the driver with the most starts."""
    start_counts = (
        results.filter(all_not_null("driver_id"))
        .groupBy(F.col("driver_id").alias("node"))
        .agg(F.count_distinct("race_id").alias("races"))
    )
    source_node = start_counts.orderBy(F.desc("races"), "node").limit(1)
    members = _with_id_range(_get_squad_members(results))
    # Deduplicate two-driver squads across races, since each BFS iteration needs a pair only once.
    is_pair = F.col("squad_size") == 2
    memberships = members.select(
        F.col("driver_id").alias("node"),
        is_pair.alias("is_pair"),
        F.when(is_pair, F.col("least_id"))
        .otherwise(F.col("race_id"))
        .alias("first_id"),
        F.when(is_pair, F.col("greatest_id"))
        .otherwise(F.col("constructor_id"))
        .alias("second_id"),
    )
    memberships = materialize(memberships.distinct(), "circles")
    distances = bfs_through_groups(
        memberships, ["is_pair", "first_id", "second_id"], source_node
    )
    return start_counts.join(distances, "node", "left").select(
        F.col("node").alias("driver_id"), "hops", F.col("via").alias("via_driver_id")
    )


def _with_id_range(members: DataFrame) -> DataFrame:
    id_ranges = members.groupBy(*SQUAD_KEY).agg(
        F.min("driver_id").alias("least_id"), F.max("driver_id").alias("greatest_id")
    )
    return join_skewed(members, id_ranges, SQUAD_KEY)


def _get_squad_members(results: DataFrame) -> DataFrame:
    """Return squad members. A driver with rows for two teams in one race belongs to both squads."""
    return with_squad_size(min_per_key(results, [*SQUAD_KEY, "driver_id"]))


def _count_teammates(members: DataFrame) -> DataFrame:
    """Count distinct teammates per driver without self-joining large squads.

    Counts from small and large squads are summed. A teammate found in both is counted once.
    """
    large_squad_members = members.filter(~in_small_squad()).select(
        "driver_id", *SQUAD_KEY
    )
    pairs = (
        build_teammate_pairs(members.filter(in_small_squad()))
        .select("a.driver_id", F.col("b.driver_id").alias("other_id"))
        .distinct()
    )
    counts = []
    if not large_squad_members.isEmpty():
        squad_sets = _build_squad_sets(large_squad_members)
        counts.append(_count_large_squad_teammates(large_squad_members, squad_sets))
        counted_pairs = _filter_pairs_sharing_large_squad(
            pairs, large_squad_members, squad_sets
        )
        pairs = pairs.join(counted_pairs, ["driver_id", "other_id"], "left_anti")
    counts.append(pairs.select("driver_id", F.lit(1).alias("teammates")))
    return (
        union_all(counts)
        .groupBy("driver_id")
        .agg(F.sum("teammates").alias("teammates"))
    )


def _build_squad_sets(large_squad_members: DataFrame) -> DataFrame:
    """Summarize each driver's large squads as a count (``squads``) and 128-bit hash (``set_id``).

    Also assign each driver a contiguous index (``seat``), which keeps driver bitmaps dense.
    """
    hash_parts = (F.bit_xor(F.xxhash64(F.lit(seed), *SQUAD_KEY)) for seed in range(2))
    squad_sets = large_squad_members.groupBy("driver_id").agg(
        F.count("*").alias("squads"),
        F.struct(*hash_parts).alias("set_id"),
        F.lit(0).alias("everyone"),
    )
    indexed = with_running_aggregates(
        squad_sets, ["everyone"], ["driver_id"], {"seat": count_before()}
    )
    return materialize(indexed, "squad-sets")


def _count_large_squad_teammates(
    large_squad_members: DataFrame, squad_sets: DataFrame
) -> DataFrame:
    """Count each driver's distinct teammates in large squads using bitmaps.

    Drivers with the same set of squads have the same count, so it is computed once per set from
    the union of the squads' bitmaps. Each bitmap row covers 32,768 drivers.
    """
    members = join_skewed(large_squad_members, squad_sets, ["driver_id"])
    driver_index = F.col("seat") + 1
    bitmaps = members.groupBy(
        *SQUAD_KEY, F.bitmap_bucket_number(driver_index).alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(driver_index)).alias("seats"))
    teammate_counts = (
        join_skewed(members.select("set_id", *SQUAD_KEY).distinct(), bitmaps, SQUAD_KEY)
        .groupBy("set_id", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("seats")).alias("drivers"))
        .groupBy("set_id")
        .agg((F.sum("drivers") - 1).alias("teammates"))
    )
    return join_skewed(squad_sets, teammate_counts, ["set_id"]).select(
        "driver_id", "teammates"
    )


def _filter_pairs_sharing_large_squad(
    pairs: DataFrame, large_squad_members: DataFrame, squad_sets: DataFrame
) -> DataFrame:
    """Return the ``pairs`` whose drivers share a large squad.

    To limit fan-out, expand the driver with fewer squads and semi-join on the other's memberships.
    """
    squad_counts = squad_sets.select("driver_id", "squads")
    pairs_with_counts = join_skewed(pairs, squad_counts, ["driver_id"])
    pairs_with_counts = join_skewed(
        pairs_with_counts, squad_counts.toDF("other_id", "other_squads"), ["other_id"]
    )
    has_fewer_squads = F.col("squads") <= F.col("other_squads")
    driver_col = "driver_id"
    other_col = "other_id"
    ordered_pairs = pairs_with_counts.select(
        driver_col,
        other_col,
        F.when(has_fewer_squads, F.col(driver_col))
        .otherwise(F.col(other_col))
        .alias("rarer_id"),
        F.when(has_fewer_squads, F.col(other_col))
        .otherwise(F.col(driver_col))
        .alias("busier_id"),
    )
    candidates = join_skewed(
        ordered_pairs, large_squad_members.toDF("rarer_id", *SQUAD_KEY), ["rarer_id"]
    )
    join_keys = ["busier_id", *SQUAD_KEY]
    return candidates.join(
        large_squad_members.toDF(*join_keys), join_keys, "left_semi"
    ).select(driver_col, other_col)
