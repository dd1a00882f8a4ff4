"""Folder and marker operations on whichever Hadoop file system a path belongs to."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` with its scheme, as Spark's readers would resolve it."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualified`, but percent-encoded."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def contains_file(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Check ``folder`` recursively for a file ending in ``suffix``, stopping at the first match."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    files = filesystem.listFiles(hadoop_path, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(suffix):
            return True
    return False


def list_visible_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names directly under ``folder``, or ``[]`` if it is missing."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_files_with_suffix(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Recursively list the non-hidden files at or under ``path`` that end in ``suffix``.

    Leaf folders can hold many files, so their filtering is pushed down to the file system.
    """
    filesystem, hadoop_path = _resolve_path(spark, path)
    folder_count = filesystem.getContentSummary(hadoop_path).getDirectoryCount()
    if folder_count == 0:
        return [path] if path.endswith(suffix) else []
    if folder_count == 1:
        glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            f"[^._]*{suffix}"
        )
        names = [
            status.getPath().getName()
            for status in filesystem.listStatus(hadoop_path, glob_filter)
        ]
    else:
        names = list_visible_children(spark, path)
    return [
        file
        for name in names
        for file in list_files_with_suffix(spark, f"{path}/{name}", suffix)
    ]


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if ``target`` exists."""
    filesystem, destination = _resolve_path(spark, target)
    filesystem.mkdirs(destination.getParent())
    if filesystem.exists(destination):
        raise FileExistsError(target)
    if not filesystem.rename(_resolve_path(spark, source)[1], destination):
        raise OSError(f"Could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless it exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically on every store. Fails if it exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``.

    It is deleted when the application exits or, if used as a context manager, when the block exits.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._filesystem, self._folder = _resolve_path(
            spark, f"{parent}/{label}-{uuid.uuid4().hex}"
        )
        self._filesystem.mkdirs(self._folder)
        self._filesystem.deleteOnExit(self._folder)
        self.path = self._filesystem.makeQualified(self._folder).toString()

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._filesystem.delete(self._folder, True)
        self._filesystem.cancelDeleteOnExit(self._folder)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
