"""Incrementally refresh the results fact, rebuilding only the entries affected by each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.concurrency import run_for_each
from pitwall.operators.joins import join_skewed
from pitwall.operators.rows import all_not_null, min_per_key, union_all
from pitwall.plans.facts import (
    FACT_SOURCES,
    RESULTS_FACT,
    empty_results_fact,
    build_results_fact,
)
from pitwall.scratch import materialize
from pitwall.sources.lake import Tables
from pitwall.sources.versioned import KeyedTable
from pitwall.specs import ENTRY_KEY, SPECS

# Columns the fact reads from each source table. Deliveries resend most dimension rows with these
# columns unchanged, which must not trigger a rebuild of all historical rows that reference them.
_SOURCE_COLUMNS = {
    "circuits": ("circuit_id",),
    "races": ("race_id", "year", "circuit_id"),
    "drivers": ("driver_id",),
    "constructors": ("constructor_id", "name"),
    "qualifying": (*ENTRY_KEY, "position"),
    "results": (
        *ENTRY_KEY,
        "result_id",
        "constructor_id",
        "position",
        "laps",
        "fastest_lap_speed",
    ),
}


class IncrementalFact:
    """The results fact together with its six source tables, each keyed by its first column.

    All seven tables share one version sequence, and the fact is committed last. Each refresh
    processes all source commits newer than the fact's version, so an interrupted refresh leaves
    the fact unchanged and the next refresh catches up.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        specs = [SPECS[name] for name in FACT_SOURCES]
        self.sources = {
            spec.name: KeyedTable(
                spark, f"{location}/{spec.name}", spec.schema, spec.columns[:1]
            )
            for spec in specs
        }
        schema = empty_results_fact(spark).schema
        self.fact = KeyedTable(spark, f"{location}/{RESULTS_FACT}", schema, ENTRY_KEY)

    def create(self, history: Tables) -> None:
        """Store the six source tables unchanged and build the initial fact. No-op if already done."""
        self._commit_sources(0, {name: history[name] for name in self.sources})
        self.fact.commit(0, build_results_fact(self._read_sources(before=1)))

    def apply(self, delivery: Tables) -> None:
        """Overwrite each delivered key with its deduplicated delivered rows, then refresh the fact.

        Rows with a null key are dropped. The delivery may contain any subset of the six tables.
        """
        version = max(
            table.next_version for table in [self.fact, *self.sources.values()]
        )
        updates = {
            name: delivery[name].filter(all_not_null(*table.key)).distinct()
            for name, table in self.sources.items()
            if name in delivery
        }
        self._commit_sources(version, updates)

        tables = self._read_sources()
        affected_keys_df = materialize(
            self._affected_entries(tables), "affected-entries"
        )
        for name in ("results", "qualifying"):
            tables[name] = join_skewed(
                tables[name], affected_keys_df, ENTRY_KEY, "left_semi"
            )
        self.fact.commit(version, build_results_fact(tables), clear=affected_keys_df)

    def read(self) -> DataFrame:
        """Read the fact table as of the last completed refresh."""
        return self.fact.read()

    def _commit_sources(self, version: int, tables: Tables) -> None:
        def commit_source(name: str) -> None:
            self.sources[name].commit(version, tables[name])

        run_for_each(self.spark, tables, commit_source)

    def _read_sources(self, before: int | None = None) -> dict[str, DataFrame]:
        return {name: table.read(before) for name, table in self.sources.items()}

    def _differences(self, name: str, new_df: DataFrame) -> DataFrame:
        """Return rows added or removed since the last refresh, comparing only ``_SOURCE_COLUMNS``."""
        table = self.sources[name]
        start_version = self.fact.next_version
        old_df = table.read(before=start_version)
        signed_df = old_df.withColumn("sign", F.lit(-1)).union(
            new_df.withColumn("sign", F.lit(1))
        )
        delivered_df = join_skewed(
            signed_df,
            table.keys_written(start_version).distinct(),
            table.key,
            "left_semi",
        )
        diff_df = delivered_df.groupBy(*_SOURCE_COLUMNS[name]).agg(
            F.sum("sign").alias("balance")
        )
        return materialize(diff_df.filter(F.col("balance") != 0), "differences")

    def _affected_entries(self, tables: Tables) -> DataFrame:
        diffs = run_for_each(
            self.spark, tables, lambda name: self._differences(name, tables[name])
        )

        def find_child_rows(
            name: str, parent_df: DataFrame, join_key: str
        ) -> DataFrame:
            return join_skewed(
                tables[name], parent_df.select(join_key), [join_key], "left_semi"
            )

        races_df = union_all(
            [diffs["races"], find_child_rows("races", diffs["circuits"], "circuit_id")]
        )
        affected_dfs = (
            diffs["results"],
            diffs["qualifying"],
            find_child_rows("results", races_df, "race_id"),
            find_child_rows("results", diffs["drivers"], "driver_id"),
            find_child_rows("results", diffs["constructors"], "constructor_id"),
        )
        return min_per_key(
            union_all(df.select(*ENTRY_KEY) for df in affected_dfs), ENTRY_KEY
        )
