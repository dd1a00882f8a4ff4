"""All-time driver ranking using PageRank over teammate head-to-head results.

A duel is two teammates finishing the same race in different positions; the better position wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.squads import (
    SQUAD_KEY,
    in_small_squad,
    get_ranked_entries,
    build_teammate_pairs,
    with_squad_size,
)
from pitwall.operators.fixed_point import solve_fixed_point
from pitwall.operators.rows import union_all
from pitwall.scratch import materialize

_NODE_KEY = ["is_relay", "id"]
_TARGET_KEY = ["to_is_relay", "to_id"]


def compute_duel_pagerank(
    results: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank over all duels, with edges directed from loser to winner.

    Each score's relative error is roughly bounded by ``tolerance``. Dangling nodes (unbeaten
    drivers) redistribute their score uniformly. That only rescales the solution, so it is handled
    by normalising at the end.
    """
    edges = _build_duel_edges(results)
    endpoints = union_all(
        edges.select(*endpoint_key, "duels").toDF(*_NODE_KEY, outcome)
        for endpoint_key, outcome in ((_NODE_KEY, "lost"), (_TARGET_KEY, "won"))
    )
    nodes = endpoints.groupBy(*_NODE_KEY).agg(
        F.sum("won").alias("duels_won"), F.sum("lost").alias("duels_lost")
    )
    nodes = materialize(nodes.fillna(0), "duellists")

    is_relay = F.col("is_relay")
    weight = F.when(is_relay, 1.0).otherwise(
        damping * F.col("share") / F.col("duels_lost")
    )
    weighted_edges = edges.join(nodes, _NODE_KEY).select(
        *_NODE_KEY, *_TARGET_KEY, weight.alias("weight")
    )
    constants = nodes.withColumn("constant", (~is_relay).cast("double"))
    raw_scores = solve_fixed_point(
        constants, weighted_edges, _NODE_KEY, tolerance
    ).filter(~is_relay)

    total_score = raw_scores.agg(F.sum("value")).first()[0]
    return nodes.join(raw_scores, _NODE_KEY).select(
        F.col("id").alias("driver_id"),
        "duels_won",
        "duels_lost",
        (F.col("value") / total_score).alias("score"),
    )


def _build_duel_edges(results: DataFrame) -> DataFrame:
    """Build loser-to-winner edges with a ``duels`` count and an unnormalised weight, ``share``."""
    entries = with_squad_size(get_ranked_entries(results))
    edges = (
        build_teammate_pairs(entries.filter(in_small_squad()))
        .filter(F.col("a.position_order") > F.col("b.position_order"))
        .groupBy(F.col("a.driver_id").alias("id"), F.col("b.driver_id").alias("to_id"))
        .agg(F.count("*").alias("duels"), F.count("*").alias("share"))
        .withColumns({"is_relay": F.lit(False), "to_is_relay": F.lit(False)})
    )
    large_squad_entries = entries.filter(~in_small_squad())
    if not large_squad_entries.isEmpty():
        edges = edges.unionByName(_build_relay_edges(large_squad_entries))
    return materialize(edges, "duels")


def _build_relay_edges(entries: DataFrame) -> DataFrame:
    """Encode the duels in large squads as at most 32 edges per entry instead of one per pair.

    At the most significant bit where two positions differ, the winner has 0 and the loser has 1.
    One intermediate (relay) node per squad, bit and common prefix therefore covers each duel
    exactly once: losers point to the relay, which propagates its full score to each winner.
    """
    unsigned_position = F.col("position_order").cast("long") + 2**31
    relay_key = [*SQUAD_KEY, "digit", "prefix"]
    position_bits = (
        entries.select(*SQUAD_KEY, "driver_id", unsigned_position.alias("place"))
        .withColumn("digit", F.explode(F.sequence(F.lit(0), F.lit(31))))
        .withColumn("prefix", F.expr("shiftright(place, digit + 1)"))
        .withColumn("loses", F.bit_get("place", "digit") == 1)
    )
    is_loser = F.col("loses")
    relay_nodes = (
        position_bits.groupBy(*relay_key)
        .agg(
            F.count_if(is_loser).alias("losers"), F.count_if(~is_loser).alias("winners")
        )
        .filter((F.col("losers") > 0) & (F.col("winners") > 0))
    )
    relay_nodes = materialize(
        relay_nodes.withColumn("relay_id", F.monotonically_increasing_id()), "relays"
    )
    return position_bits.join(relay_nodes, relay_key).select(
        (~is_loser).alias("is_relay"),
        F.when(is_loser, F.col("driver_id")).otherwise(F.col("relay_id")).alias("id"),
        is_loser.alias("to_is_relay"),
        F.when(is_loser, F.col("relay_id"))
        .otherwise(F.col("driver_id"))
        .alias("to_id"),
        F.when(is_loser, F.col("winners")).otherwise(F.col("losers")).alias("duels"),
        F.lit(1).alias("share"),
    )
