"""Fallback database for jobs run without an explicit one, such as trial runs and tests."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import SparkSession

from pitwall.scratch import create_scratch_folder
from pitwall.sources.jdbc import Database

SCRATCH_DATABASE_URL = "spark.pitwall.scratchDatabaseUrl"

_DERBY_OPTIONS = {
    "driver": "org.apache.derby.jdbc.EmbeddedDriver",
    # Derby stores text as CLOB, which it cannot compare.
    "pushDownPredicate": "false",
}
_DERBY_IMPORT = (
    "CALL SYSCS_UTIL.SYSCS_IMPORT_TABLE("
    "UPPER('{schema}'), UPPER('{table}'), '{file}', NULL, NULL, 'UTF-8', 0)"
)


def embedded_database(path: str, schema: str) -> Database:
    """Return an embedded Derby database at an absolute local path, created on first use.

    Derby ships with Spark and needs no server, but only the JVM that opened the database can
    access it, so it works in local mode only.
    """
    return Database(
        f"jdbc:derby:{path};create=true",
        schema,
        _DERBY_OPTIONS,
        connections=4,
        staging_dir=f"file:{path}-staging",
        bulk_load=_DERBY_IMPORT,
        rename="RENAME TABLE {schema}.{table} TO {new_name}",
        finite_floats_only=True,
        concurrent_loads=False,
    )


def scratch_database(spark: SparkSession, schema: str) -> Database:
    """Return a scratch database for ``schema``.

    Uses ``spark.pitwall.scratchDatabaseUrl`` if set, otherwise a new embedded database. The setting
    is required on a cluster, because executors cannot share an embedded database.
    """
    url = spark.conf.get(SCRATCH_DATABASE_URL, None)
    if url:
        return Database(url, schema)
    folder = create_scratch_folder(spark, "database")
    if folder.startswith("file:"):
        return embedded_database(f"{folder.removeprefix('file:')}/{schema}", schema)
    # Derby cannot store a database on a remote file system or load staged files from one.
    in_memory_db = embedded_database(f"memory:{uuid.uuid4().hex}", schema)
    return replace(in_memory_db, staging_dir=None, bulk_load=None)
