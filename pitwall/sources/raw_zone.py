"""Batch and streaming readers for raw zone datasets, driven by their table specs.

A dataset consists of every file or folder directly under the raw root whose name, up to the first
dot, matches the dataset name. CSV and JSON Lines files are split across tasks. A JSON array file
is a single document and is read by one task.

All files are read as text and parsed record by record. Spark's JSON source would reject a whole
array file over one malformed element and accept a line with trailing garbage after its object, and
its CSV source would treat the second line as the header if the first is blank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pitwall import filesystem
from pitwall.functions.object_keys import is_hidden
from pitwall.functions.text import is_blank
from pitwall.operators.rows import empty_table, rename
from pitwall.sources import object_tasks, records
from pitwall.sources.object_store import read_objects
from pitwall.specs import FileFormat, TableSpec

SOURCE_KEY = "source_key"

# Spark's file sources skip files with this suffix, even though they are not hidden.
_COPYING_SUFFIX = "._COPYING_"
_FILE_PATH = "_metadata.file_path"
_FILE_OPTIONS = {
    "recursiveFileLookup": "true",
    # Deliveries include hidden .crc files, which Hadoop would mistake for its own checksums.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def scan_dataset(spark: SparkSession, raw_root: str, spec: TableSpec) -> DataFrame:
    """Read the dataset as typed rows with source column names and each file's ``source_key``."""
    root = filesystem.qualified(spark, raw_root)
    paths = _list_dataset_paths(spark, root, spec.name)
    if not paths:
        empty_records = empty_table(spark, f"{SOURCE_KEY} string, record string")
        return records.parse_records(empty_records, spec, [SOURCE_KEY])
    if _find_skipped_files(spark, paths):
        raw_records = records.split_records(read_objects(spark, root, spec.name), spec)
        with_source_key = raw_records.withColumnRenamed("object_key", SOURCE_KEY)
        return records.parse_records(with_source_key, spec, [SOURCE_KEY])
    return _scan(spark.read, root, spec)


def read_dataset(spark: SparkSession, raw_root: str, spec: TableSpec) -> DataFrame:
    """Read the dataset as a typed table with clean column names. A missing dataset is empty."""
    return rename(scan_dataset(spark, raw_root, spec).drop(SOURCE_KEY), spec.renames)


def stream_dataset(
    spark: SparkSession,
    raw_root: str,
    spec: TableSpec,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream clean rows from files as they arrive, each with its file's ``source_key``."""
    root = filesystem.qualified(spark, raw_root)
    reader = _build_stream_reader(
        spark, _list_dataset_paths(spark, root, spec.name), max_files_per_batch
    )
    return rename(_scan(reader, root, spec), spec.renames)


def stream_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream each ``line`` of the files arriving in ``folder``, in file order, including blanks.

    Each row has the ``source_key`` of its file and the ``split_start`` offset of its input split.
    """
    root = filesystem.qualified(spark, folder)
    reader = _build_stream_reader(spark, [root], max_files_per_batch)
    return _read_texts(reader, root, filesystem.escape_glob(root)).withColumnRenamed(
        "text", "line"
    )


def _build_stream_reader(
    spark: SparkSession, paths: list[str], max_files_per_batch: int | None
) -> DataStreamReader:
    if skipped_files := _find_skipped_files(spark, paths):
        raise ValueError(
            f"A file stream cannot see {len(skipped_files)} file(s), such as {skipped_files[0]}. "
            "Wait until their copying has ended, or rename them."
        )
    # By default, Spark ignores new files with a timestamp over a week older than the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def _list_dataset_paths(spark: SparkSession, root: str, dataset: str) -> list[str]:
    """Return the paths of the dataset's top-level files and folders."""
    names = filesystem.list_visible_children(spark, root)
    return [f"{root}/{name}" for name in names if name.partition(".")[0] == dataset]


def _find_skipped_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the data files that Spark's file sources would silently skip."""
    return [
        file
        for path in paths
        for file in filesystem.list_files_with_suffix(spark, path, _COPYING_SUFFIX)
    ]


def _source_key(root: str) -> Column:
    """Return the path of each row's source file, relative to ``root``."""
    depth = root.rstrip("/").count("/") + 1
    encoded_path = F.get(F.split(_FILE_PATH, "/", depth + 1), depth)
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _read_texts(
    reader: DataFrameReader | DataStreamReader,
    root: str,
    pattern: str,
    whole: bool = False,
) -> DataFrame:
    """Read files into a ``text`` column, one row per line, or per file if ``whole`` is set."""
    key = _source_key(root)
    # Spark already skips hidden files, except for some that start with an underscore.
    is_visible = ~F.col(_FILE_PATH).contains("/_") | ~is_hidden(key)
    df = (
        reader.options(**_FILE_OPTIONS)
        .text(pattern, wholetext=whole)
        .filter(is_visible)
    )
    return df.select(
        key.alias(SOURCE_KEY),
        F.col("_metadata.file_block_start").alias("split_start"),
        records.strip_byte_order_mark(F.col("value")).alias("text"),
    )


def _scan(
    reader: DataFrameReader | DataStreamReader, root: str, spec: TableSpec
) -> DataFrame:
    is_array = spec.layout is FileFormat.JSON_ARRAY
    pattern = filesystem.escape_glob(f"{root}/{spec.name}") + "{,.*}"
    texts = _read_texts(reader, root, pattern, whole=is_array)
    if spec.layout is FileFormat.CSV_WITH_HEADER:
        first_split_key = F.when(
            F.col("split_start") == 0, F.col(SOURCE_KEY)
        ).otherwise("")
        texts = texts.withColumn("head_of", first_split_key)
        texts = texts.mapInArrow(
            object_tasks.drop_first_lines, texts.schema.toNullable()
        )
    if is_array:
        raw_records = records.split_texts(texts, F.lit(spec.layout.value), [spec])
    else:
        raw_records = texts.filter(~is_blank(F.col("text"))).withColumnRenamed(
            "text", "record"
        )
    return records.parse_records(raw_records, spec, [SOURCE_KEY])
