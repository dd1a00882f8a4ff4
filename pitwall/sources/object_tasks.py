"""Executor-side functions that list, read and copy objects in an object store.

This module is pickled by value and shipped with the tasks, so it imports nothing from this package.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import shutil
import string
import uuid
from collections.abc import Iterator
from functools import cache
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

LISTING_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)
WRITE_RESULT_SCHEMA = pa.schema(
    {"object_key": pa.string(), "size_bytes": pa.int64(), "sha256": pa.string()}
)

_CHUNK_BYTES = 1024 * 1024


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and a path within it."""
    encoded_uri = quote(uri, safe=string.punctuation)
    store, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", encoded_uri))
    return store, root.rstrip("/")


def list_folders(root_uri: str, folders: Batches) -> Batches:
    """List the direct children of each folder key. Subfolders are listed as folder markers."""
    store, root = open_store(root_uri)
    for batch in folders:
        for folder in batch["object_key"].to_pylist():
            children = [
                {
                    "object_key": folder
                    + child.base_name
                    + ("" if child.is_file else "/"),
                    "modified_at": child.mtime,
                    "size_bytes": child.size or 0,
                }
                for child in store.get_file_info(fs.FileSelector(f"{root}/{folder}"))
                if child.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(children, LISTING_SCHEMA)


def read_pieces(root_uri: str, pieces: Batches) -> Batches:
    """Read the lines that begin in each split's ``start`` to ``end`` byte range.

    Appends their bytes as ``content`` and their count as ``lines``.
    """
    store, root = open_store(root_uri)
    for batch in pieces:
        for index, split in enumerate(
            batch.select(["object_key", "start", "end"]).to_pylist()
        ):
            key, start, end = split.values()
            with store.open_input_file(f"{root}/{key}") as file:
                start = _find_line_start(file, start, end)
                if start < end:
                    end = _find_line_start(file, end, file.size())
                content = file.read_at(end - start, start)
            line_count = (
                content.count(b"\n") + content.count(b"\r") - content.count(b"\r\n")
            )
            row = batch.slice(index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )
            yield row.append_column("lines", pa.array([line_count]))


def drop_first_lines(lines: Batches) -> Batches:
    """Drop each file's first line. ``head_of`` is the file's key in its first split, else ''."""
    last_key = pa.array([""])
    for batch in filter(len, lines):
        file_keys = batch["head_of"]
        previous_keys = pa.concat_arrays(
            [last_key.cast(file_keys.type), file_keys[:-1]]
        )
        yield batch.filter(
            pc.or_(pc.equal(file_keys, previous_keys), pc.equal(file_keys, ""))
        )
        last_key = file_keys[-1:]


def copy_objects(target_uri: str, objects: Batches) -> Batches:
    """Copy each object to the target from its ``content`` if present, else from ``source_root``."""
    open_store_cached = cache(open_store)
    target, target_root = open_store_cached(target_uri)

    def open_source(row: dict) -> pa.NativeFile:
        if "content" in row:
            return pa.BufferReader(row["content"])
        source, source_root = open_store_cached(row["source_root"])
        return source.open_input_stream(
            f"{source_root}/{row['object_key']}", compression=None
        )

    for batch in objects:
        write_results = []
        for row in batch.to_pylist():
            key = row["object_key"]
            path = _resolve_key_path(target_root, key)
            if key.endswith("/"):
                target.create_dir(path)
                size, digest = 0, None
            else:
                with open_source(row) as stream:
                    _write_atomically(stream, target, path)
                size, digest = _compute_size_and_checksum(target, path)
            write_results.append(
                {"object_key": key, "size_bytes": size, "sha256": digest}
            )
        yield pa.RecordBatch.from_pylist(write_results, WRITE_RESULT_SCHEMA)


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the position of the first line start at or after ``offset``, capped at ``limit``."""
    while 0 < offset < limit:
        newline_index = file.read_at(
            min(_CHUNK_BYTES, limit - offset), offset - 1
        ).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index
        offset += _CHUNK_BYTES
    return min(offset, limit)


def _resolve_key_path(root: str, key: str) -> str:
    """Resolve an untrusted key to a path, rejecting path traversal and aliases of other keys."""
    relative_path = key.removesuffix("/")
    if {"", ".", ".."} & set(relative_path.split("/")):
        raise ValueError(f"Object key {key!r} does not name a place inside the target")
    return f"{root}/{relative_path}"


def _write_atomically(source: pa.NativeFile, store: fs.FileSystem, path: str) -> None:
    """Write to a hidden temp file and rename it, so readers never see a partial object."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.landing-{uuid.uuid4().hex}"
    store.create_dir(folder)
    sink = store.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            shutil.copyfileobj(source, sink, _CHUNK_BYTES)
        store.move(temp_path, path)
    except OSError:
        store.delete_file(temp_path)
        raise


def _compute_size_and_checksum(store: fs.FileSystem, path: str) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    with store.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            size += len(chunk)
            digest.update(chunk)
    return size, digest.hexdigest()
