"""Helpers for running this package's Arrow code on executors and for task-level file I/O."""

from __future__ import annotations

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import filesystem
from pitwall.llm.arrays import iter_batch_slices
from pitwall.scratch import get_scratch_root
from pitwall.sources.object_tasks import open_store

Batches = Iterator[pa.RecordBatch]

# Keep slices small: vectorized code needs tens of bytes of memory per byte of input text.
SLICE_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).parent.parent
_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def to_valid_utf8(column: str) -> Column:
    """Convert ``column`` to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def per_text(
    func: Callable[[pa.Array], pa.Array],
    column: str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as a scalar Arrow UDF, in slices of whole texts."""
    _ship_library(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        with _release_memory_on_exit():
            return pa.concat_arrays(
                [func(texts[part]) for part in iter_batch_slices(texts, slice_bytes)]
            )

    return F.arrow_udf(apply_in_slices, return_type)(to_valid_utf8(column))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    _ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            yield from func(batches)

    return df.mapInArrow(process_partition, schema)


def batches_or_none(batches: Batches) -> Batches | None:
    """Return the batches, or None if empty. The peeked batch is not retained once consumed."""
    first = next(batches, None)
    return None if first is None else chain(iter([first]), batches)


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its URI. Raise ``FileExistsError`` if it is not empty."""
    if filesystem.list_visible_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    return filesystem.qualified_uri(spark, folder).rstrip("/")


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    store, folder = open_store(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    store.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    store, path = open_store(uri)
    return store.open_input_file(path)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Release unused memory so that reused Python workers do not stay at peak usage while idle."""
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _ship_library(spark: SparkSession) -> None:
    """Ship the source to executors once per application, unless already submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        folder = filesystem.TemporaryFolder(
            spark, get_scratch_root(spark), "pitwall-source"
        ).path
        filesystem.write_file(
            spark, f"{folder}/pitwall-source.zip", zip_buffer.getvalue()
        )
        sc.addPyFile(f"{folder}/pitwall-source.zip")
        _shipped_app_ids.add(sc.applicationId)
