"""Read and write an object store as a DataFrame with one row per object.

Each DataFrame has an ``object_key`` column. The bytes are either in a ``content`` column or, for a
listing, at ``source_root`` plus the key. Listing, reading and copying run on the executors.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import filesystem
from pitwall.functions.object_keys import dataset_name, is_folder_marker, is_hidden
from pitwall.operators.rows import repartition_across_cores, union_all
from pitwall.scratch import materialize
from pitwall.sources import object_tasks
from pitwall.sources.records import LINES_BEFORE, filter_data_files
from pitwall.specs import SPECS, FileFormat

cloudpickle.register_pickle_by_value(object_tasks)

_LISTING_SCHEMA = "object_key string, modified_at timestamp, size_bytes bigint"
_WRITE_RESULT_SCHEMA = "object_key string, size_bytes bigint, sha256 string"


def list_objects(
    spark: SparkSession, root: str, include_hidden: bool = True
) -> DataFrame:
    """List ``root`` recursively, including empty files and folders, with one job per level."""
    root_uri = filesystem.qualified_uri(spark, root)
    list_folders = partial(object_tasks.list_folders, root_uri)
    folders = spark.range(0, 1, 1, 1).select(F.lit("").alias("object_key"))
    key, listings = F.col("object_key"), []
    while True:
        children = folders.mapInArrow(list_folders, _LISTING_SCHEMA)
        if not include_hidden:
            children = children.filter(~is_hidden(key))
        listings.append(materialize(children, "listing"))
        subfolders = listings[-1].filter(is_folder_marker(key))
        if subfolders.isEmpty():
            return union_all(listings).withColumn("source_root", F.lit(root_uri))
        folders = repartition_across_cores(subfolders.select(key), "object_key")


def read_objects(
    spark: SparkSession, root: str, *datasets: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read the datasets' data files once, materializing their ``content`` in a scratch table.

    Used by jobs that audit or merge a delivery, which need each record's position in its file.
    Large line-delimited files are read by multiple tasks, one row per split. Each split holds about
    ``split_bytes`` of complete lines, and ``lines_before`` gives its line offset in the file.
    """
    key = F.col("object_key")
    size = F.col("size_bytes")
    start = F.col("start")
    splittable = [
        spec.name for spec in SPECS.values() if spec.layout is not FileFormat.JSON_ARRAY
    ]
    step = F.when(dataset_name(key).isin(splittable), split_bytes).otherwise(size + 1)
    listing = list_objects(spark, root, include_hidden=False).drop("source_root")
    splits = (
        filter_data_files(listing, *datasets)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), step)),
        )
        .withColumn("end", F.least(start + step, size))
        .repartition(spark.sparkContext.defaultParallelism, key, start)
    )
    read_splits = partial(
        object_tasks.read_pieces, filesystem.qualified_uri(spark, root)
    )
    schema = (
        f"{_LISTING_SCHEMA}, start bigint, end bigint, content binary, lines bigint"
    )
    splits = materialize(splits.mapInArrow(read_splits, schema), "objects")

    running_total = F.sum("lines").over(Window.partitionBy(key).orderBy(start))
    line_offsets = splits.select(
        key, start, (running_total - F.col("lines")).alias(LINES_BEFORE)
    )
    with_offsets = splits.join(
        line_offsets.filter(start > 0), ["object_key", "start"], "left"
    )
    return with_offsets.fillna({LINES_BEFORE: 0}).drop("start", "end", "lines")


def write_objects(objects: DataFrame, root: str) -> DataFrame:
    """Write each object to ``root/<key>`` and return its size and SHA-256 as read back.

    Existing objects with the same key are overwritten and others are untouched. Each object is
    written atomically, so task retries and reruns are safe.
    """
    source_col = "content" if "content" in objects.columns else "source_root"
    to_copy = repartition_across_cores(
        objects.select("object_key", source_col), "object_key"
    )
    filesystem.make_folder(objects.sparkSession, root)
    copy = partial(
        object_tasks.copy_objects, filesystem.qualified_uri(objects.sparkSession, root)
    )
    return materialize(to_copy.mapInArrow(copy, _WRITE_RESULT_SCHEMA), "receipts")
