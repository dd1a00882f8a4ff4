"""Expressions to parse and classify object keys (paths relative to the store's root)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_FOLDER = "raw"


def is_folder_marker(key: Column) -> Column:
    """Check for a trailing slash, which marks the empty objects that stores list as folders."""
    return key.endswith("/")


def is_hidden(key: Column) -> Column:
    """Check for a path segment starting with ``.`` or ``_`` (checksums, markers, partial copies)."""
    return key.rlike(r"(\A|/)[._]")


def is_data_file(key: Column) -> Column:
    """Return whether the object is a data file: neither a folder marker nor hidden."""
    return ~is_folder_marker(key) & ~is_hidden(key)


def entry_name(key: Column) -> Column:
    """Return the key's top-level file or folder name."""
    return F.substring_index(key, "/", 1)


def dataset_name(key: Column) -> Column:
    """The entry name up to its first dot: ``drivers.json/part_3.json`` is in ``drivers``."""
    return F.substring_index(entry_name(key), ".", 1)


def raw_key(key: Column) -> Column:
    """Return a source object's destination key in the target store's raw folder."""
    return F.concat(F.lit(f"{RAW_FOLDER}/"), key)
