"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pitwall.filesystem import TemporaryFolder
from pitwall.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when the application or :func:`scratch_scope` ends."""
    return _create_temporary_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Evaluate ``df`` once by writing it to a scratch Parquet table and reading it back.

    The result survives executor loss. Unlike ``checkpoint()``, it also has accurate size
    statistics, so joins in the next iteration of a loop are planned on actual sizes, not estimates.
    """
    return _stored(df, create_scratch_folder(df.sparkSession, label))


class LoopState:
    """Like :func:`materialize`, but keeps only the latest iteration of a loop on disk."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._latest = ExitStack()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous iteration's output, which it may read."""
        with self._latest.pop_all():
            folder = _create_temporary_folder(df.sparkSession, self._label)
            return _stored(df, self._latest.enter_context(folder))


def _create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_scratch_root(spark), f"pitwall-{label}")
    if scope := _current_scope.get():
        scope.push(folder)
    return folder


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
