"""Size shuffles by row count, so that more input produces more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. Narrow, repetitive rows such as laps expand about 20x in a
sort or a hash table, so a normal-sized task can need gigabytes of memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = "spark.pitwall.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count: 1 if the rows fit one task, else a multiple of the core count."""
    min_partitions = ceil(row_count / _get_rows_per_task(spark))
    cores = spark.sparkContext.defaultParallelism
    return ceil(min_partitions / cores) * cores if min_partitions > 1 else 1


def repartition_by_key(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``key_cols``, using enough partitions for ``row_count`` rows in total."""
    num_partitions = get_partition_count(df.sparkSession, row_count)
    return (
        df.repartition(num_partitions, *key_cols)
        if num_partitions > 1
        else df.repartition(*key_cols)
    )


def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row of a stored table, with its occurrence count in ``count_col``.

    Map-side aggregation makes each task hold every distinct row it scans. For a large table, that
    only pays off for hash buckets skewed by duplicates; the other rows are shuffled first.
    """

    def count_occurrences(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*df.columns).agg(F.count("*").alias(count_col))

    spark, row_count = df.sparkSession, df.count()
    num_partitions = get_partition_count(spark, row_count)
    if num_partitions == 1:
        return count_occurrences(df)
    hashable_cols = [
        column for column, type_name in df.dtypes if "map<" not in type_name
    ]
    bucket = F.pmod(F.xxhash64(F.lit(0), *hashable_cols), F.lit(num_partitions))
    bucket_sizes_df = df.groupBy(bucket.alias("share")).count()
    skewed_buckets = bucket_sizes_df.filter(
        F.col("count") > 2 * _get_rows_per_task(spark)
    ).collect()
    is_skewed = bucket.isin([row.share for row in skewed_buckets])
    repartitioned_df = repartition_by_key(df.filter(~is_skewed), df.columns, row_count)
    return count_occurrences(repartitioned_df).union(
        count_occurrences(df.filter(is_skewed))
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
