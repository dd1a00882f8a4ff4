"""Helpers for squads: the drivers who started the same race for the same team.

A squad usually has two drivers, but its size is unbounded. Jobs self-join small squads and avoid
the quadratic join for large ones, unless the output itself is a list of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.entities import deduplicate_entries
from pitwall.operators.joins import join_skewed
from pitwall.operators.rows import all_not_null
from pitwall.scratch import materialize

SQUAD_KEY = ("race_id", "constructor_id")

_MAX_SMALL_SQUAD_SIZE = 16
_TILE_SIZE = 1_000


def get_ranked_entries(results: DataFrame) -> DataFrame:
    """Return deduplicated entries with a non-null ``position_order`` for teammate comparisons."""
    return deduplicate_entries(results, "constructor_id", "position_order").filter(
        all_not_null("position_order")
    )


def in_small_squad() -> Column:
    """Return a predicate for squads that are small enough to self-join cheaply."""
    return F.col("squad_size") <= _MAX_SMALL_SQUAD_SIZE


def with_squad_size(members: DataFrame) -> DataFrame:
    """Add ``squad_size`` and keep only squads with at least two members."""
    members = members.filter(all_not_null(*SQUAD_KEY))
    sizes = members.groupBy(*SQUAD_KEY).agg(F.count("*").alias("squad_size"))
    members_with_size = join_skewed(
        members, sizes.filter(F.col("squad_size") > 1), SQUAD_KEY
    )
    return materialize(members_with_size, "squads")


def build_teammate_pairs(members: DataFrame) -> DataFrame:
    """Return all ordered pairs of distinct members of each squad as structs ``a`` and ``b``.

    To limit skew, each squad is hashed into blocks of about 1,000 members, and each pair of blocks
    gets its own join key. Spark's size estimates account for neither the block replication nor the
    join fan-out, so the join strategy and partition count are set explicitly.
    """
    num_blocks = F.ceil(F.col("squad_size") / _TILE_SIZE)
    block_id = F.pmod(F.xxhash64("driver_id"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    join_keys = [*SQUAD_KEY, "a_block", "b_block"]
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(alias: str, other_alias: str) -> DataFrame:
        replicated = members.select(
            *SQUAD_KEY,
            F.struct(*members.columns).alias(alias),
            block_id.alias(f"{alias}_block"),
            all_block_ids.alias(f"{other_alias}_block"),
        )
        return replicated.repartition(num_partitions, *join_keys).hint("merge")

    pairs = build_join_side("a", "b").join(build_join_side("b", "a"), join_keys)
    return pairs.filter(F.col("a.driver_id") != F.col("b.driver_id")).select("a", "b")
