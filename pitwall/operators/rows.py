"""Small row and column helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_REPEAT_CHUNK_SIZE = 100_000


def all_not_null(*columns: str) -> Column:
    """Build a not-null predicate on all ``columns``. Unlike ``dropna``, it pushes down to Parquet."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins against it."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_struct = F.lit(None).cast(row_type).alias("row")
    return spark.range(0).select(null_struct).select("row.*").filter(F.lit(False))


def constant_table(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of constants, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), list(columns))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that ``a`` to ``b`` and ``b`` to ``c`` do not cascade."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Catalyst pushes a filter below a projection by inlining the projected expression. A generator
    blocks that pushdown.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, exploding in two steps to avoid large arrays."""
    chunk_start = F.explode(
        F.sequence(F.lit(0), num_copies - 1, F.lit(_REPEAT_CHUNK_SIZE))
    )
    chunk_size = F.least(num_copies - F.col("_first_copy"), F.lit(_REPEAT_CHUNK_SIZE))
    chunks_df = df.filter(num_copies > 0).withColumn("_first_copy", chunk_start)
    return chunks_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).select(*df.columns)


def repartition_across_cores(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition across all cores, for work that is expensive relative to the data size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, unique_key)


def min_per_key(df: DataFrame, key_cols: Sequence[str], *columns: str) -> DataFrame:
    """Return one row per fully non-null key, with the non-null minimum of each of ``columns``."""
    valid_df = df.filter(all_not_null(*key_cols))
    if not columns:
        return valid_df.select(*key_cols).distinct()
    return valid_df.groupBy(*key_cols).agg(
        *(F.min(name).alias(name) for name in columns)
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(*df.columns)
    )
