"""Apply deliveries to stored tables incrementally, without reloading their history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pitwall.operators.joins import join_skewed
from pitwall.operators.rows import all_not_null, latest_per_key
from pitwall.scratch import materialize
from pitwall.sources.records import parse_objects
from pitwall.sources.versioned import AppendLog, KeyedTable
from pitwall.specs import TableSpec

# Lineage of a delivered row. The field order is also the sort order for picking the latest row.
_LINEAGE_SCHEMA = StructType(
    [
        StructField("modified_at", TimestampType()),
        StructField("object_key", StringType()),
        StructField("record_no", LongType()),
    ]
)


class DeliveredTable:
    """A stored table in which each delivery overwrites the rows for the keys it contains.

    Each delivery is one atomic commit: an interrupted load leaves the table unchanged, and rows for
    other keys are neither read nor rewritten. Delivered rows with a null in any key column go to
    the ``rejected`` log, along with their source file and record number.
    """

    def __init__(
        self, spark: SparkSession, location: str, spec: TableSpec, key: Sequence[str]
    ) -> None:
        self.spec = spec
        self.key = list(key)
        self.table = KeyedTable(spark, f"{location}/table", spec.schema, key)
        self.rejected = AppendLog(
            spark, f"{location}/rejected", StructType([*_LINEAGE_SCHEMA, *spec.schema])
        )

    def create(self, history_df: DataFrame) -> None:
        """Initialize the table with its historical rows, unchanged. No-op if the table exists."""
        self.table.commit(0, history_df)

    def merge(self, objects_df: DataFrame) -> DataFrame:
        """Upsert the latest delivered row for each key.

        Returns the merged table with a ``merge_action`` of ``inserted``, ``replaced`` or ``kept``.
        """
        version = self.table.next_version
        latest_df = latest_per_key(
            self._accept(objects_df), self.key, _LINEAGE_SCHEMA.names
        )
        self.table.commit(version, latest_df)

        delivered_keys_df = self.table.keys_written(since=version)
        existing_keys_df = (
            self.table.lookup(delivered_keys_df, before=version)
            .select(*self.key)
            .distinct()
        )
        actions_df = delivered_keys_df.join(
            existing_keys_df.withColumn("merge_action", F.lit("replaced")),
            self.key,
            "left",
        ).fillna({"merge_action": "inserted"})
        merged_df = join_skewed(self.table.read(), actions_df, self.key, "left")
        return merged_df.select(*self.spec.columns, "merge_action").fillna(
            {"merge_action": "kept"}
        )

    def replace(self, objects_df: DataFrame) -> DataFrame:
        """Overwrite each delivered key with its deduplicated delivered rows and return the table."""
        deduplicated_df = self._accept(objects_df).select(*self.spec.columns).distinct()
        self.table.commit(self.table.next_version, deduplicated_df)
        return self.table.read()

    def _accept(self, objects_df: DataFrame) -> DataFrame:
        df = materialize(
            parse_objects(objects_df, self.spec, _LINEAGE_SCHEMA.names), "delivery"
        )
        has_key = all_not_null(*self.key)
        # Exclude previously rejected rows so that logging is idempotent when a delivery is replayed.
        rejected_df = df.filter(~has_key).subtract(self.rejected.read())
        self.rejected.commit(self.rejected.next_version, rejected_df)
        return df.filter(has_key)


def diff_delivery(stored_df: DataFrame, delivered_df: DataFrame, key: str) -> DataFrame:
    """Classify each key in either input as ``new``, ``changed``, ``same`` or ``not_delivered``.

    A column has changed if its set of values, including null, differs between the key's stored and
    delivered rows. The sets are compared by aggregating per value and are never collected.
    """
    columns = stored_df.columns
    combined_df = (
        stored_df.withColumn("is_delivered", F.lit(False))
        .unionByName(
            delivered_df.select(*columns).withColumn("is_delivered", F.lit(True))
        )
        .filter(F.col(key).isNotNull())
    )
    unpivot_expr = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in columns))
    )
    stored_count = F.col("stored_rows")
    delivered_count = F.col("delivered_rows")
    value_counts_df = (
        combined_df.select(
            key, "is_delivered", unpivot_expr.alias("column_no", "value")
        )
        .groupBy(key, "column_no", "value")
        .agg(
            F.count_if(~F.col("is_delivered")).alias("stored_rows"),
            F.count_if("is_delivered").alias("delivered_rows"),
        )
    )

    is_key_column = F.col("column_no") == columns.index(key)
    is_unmatched = (stored_count == 0) | (delivered_count == 0)
    changed_cols = (
        F.when(F.bool_or(is_unmatched & (F.col("column_no") == index)), name)
        for index, name in enumerate(columns)
    )
    diff_df = value_counts_df.groupBy(key).agg(
        F.sum(F.when(is_key_column, stored_count)).alias("stored_rows"),
        F.sum(F.when(is_key_column, delivered_count)).alias("delivered_rows"),
        F.concat_ws(",", *changed_cols).alias("differing"),
    )
    status = (
        F.when(stored_count == 0, "new")
        .when(delivered_count == 0, "not_delivered")
        .when(F.col("differing") != "", "changed")
        .otherwise("same")
    )
    return diff_df.select(
        key,
        status.alias("status"),
        stored_count,
        delivered_count,
        F.when(status == "changed", F.col("differing")).alias("changed_columns"),
    )
