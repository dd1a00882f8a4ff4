"""Versioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and a job cannot overwrite the folder it reads from. Each commit
therefore writes only its own rows to a new segment folder, then publishes it by creating an empty
commit marker. An interrupted write has no marker and is never read. Versions that are already
committed are skipped, so replaying a micro-batch is idempotent. A table supports only one writer
at a time.

Each segment is sorted by the table's key across its files and written in small Parquet pages, so a
key lookup reads about the same amount of data regardless of table size.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from pitwall import filesystem
from pitwall.operators.joins import join_skewed, filter_by_keys
from pitwall.operators.rows import empty_table, latest_per_key, union_all

_VERSION = "_version"
_REMOVED = "_removed"
_MAX_SEGMENTS = 16
_LOOKUP_WRITE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "2000",
}


class _VersionSegment(NamedTuple):
    """A folder holding the data written by versions ``first`` through ``last``."""

    first: int
    last: int
    name: str


class AppendLog:
    """An append-only versioned table, optimized for lookups by ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)

    @property
    def next_version(self) -> int:
        """The version after the latest commit, or 0 for a new table."""
        return max((segment.last + 1 for segment in self._layers()), default=0)

    def commit(self, version: int, df: DataFrame) -> None:
        """Commit ``df`` as ``version``, unless the table has already reached that version."""
        if version >= self.next_version:
            self._fold_small_layers()
            self._write_layer(version, version, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the given version."""
        segments = self._live_layers(before)
        return self._visible(self._standing(self._scan(segments), segments))

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only the rows that match ``keys`` on all of its columns."""
        segments = self._live_layers(before)
        df = (
            filter_by_keys(self._scan(segments), keys)
            if segments
            else self._scan(segments)
        )
        return self._visible(self._standing(df, segments))

    def superseded_paths(self) -> list[str]:
        """Return markers and folders that no new reader needs, for a retention policy to expire."""
        names = [
            segment.name for segment in set(self._layers()) - set(self._live_layers())
        ]
        return [
            f"{self.path}/{subdir}/{name}"
            for subdir in ("commits", "data")
            for name in names
        ]

    @property
    def _stored_schema(self) -> StructType:
        return self.schema

    def _standing(
        self, df: DataFrame, segments: Sequence[_VersionSegment]
    ) -> DataFrame:
        return df

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names)

    def _layers(self) -> list[_VersionSegment]:
        names = filesystem.list_visible_children(self.spark, f"{self.path}/commits")
        return [_VersionSegment(*map(int, name.split("-")[:2]), name) for name in names]

    def _live_layers(self, before: int | None = None) -> list[_VersionSegment]:
        """Return the segments to read, oldest first, excluding those superseded by compaction."""
        active: list[_VersionSegment] = []
        for segment in sorted(
            self._layers(), key=lambda segment: (segment.first, -segment.last)
        ):
            is_superseded = active and segment.first <= active[-1].last
            if not is_superseded and (before is None or segment.last < before):
                active.append(segment)
        return active

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _scan(self, segments: Sequence[_VersionSegment]) -> DataFrame:
        schema = StructType([*self._stored_schema, StructField(_VERSION, LongType())])
        if not segments:
            return empty_table(self.spark, schema)
        folders = (
            filesystem.escape_glob(self._folder(segment.name)) for segment in segments
        )
        return self.spark.read.schema(schema).parquet(*folders)

    def _write_layer(
        self, first_version: int, last_version: int, df: DataFrame
    ) -> None:
        name = f"{first_version:010}-{last_version:010}-{uuid.uuid4().hex}"
        casts = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()})"
            for f in self._stored_schema
        )
        df = df.selectExpr(*casts)
        if self.key:
            # Salt with a hash of the whole row so that a hot key can span multiple files.
            df = df.repartitionByRange(*self.key, F.xxhash64(*df.columns))
            df = df.sortWithinPartitions(*self.key)
        with_version = df.withColumn(_VERSION, F.lit(last_version).cast("long"))
        with_version.write.options(**_LOOKUP_WRITE_OPTIONS).parquet(self._folder(name))
        filesystem.create_marker(self.spark, f"{self.path}/commits/{name}")

    def _fold_small_layers(self) -> None:
        """Compact the newest segments into one to limit read amplification.

        An older segment is included if it is no larger than the newer ones combined. Each row is
        therefore rewritten a logarithmic number of times, and superseded rows are eventually
        dropped from the oldest segment too.
        """
        segments = self._live_layers()
        if len(segments) < _MAX_SEGMENTS:
            return
        sizes = [
            filesystem.size_bytes(self.spark, self._folder(s.name)) for s in segments
        ]
        start = len(segments) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        to_compact = segments[start:]
        compacted = self._standing(self._scan(to_compact), to_compact)
        self._write_layer(to_compact[0].first, to_compact[-1].last, compacted)


class KeyedTable(AppendLog):
    """A merge-on-read table in which each version replaces all rows for the keys it writes.

    The cost of a commit depends on the rows written, not on the table size. Rows with a null in
    the key are never replaced. Lookups must use key columns.
    """

    def commit(
        self, version: int, df: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Replace the rows for the keys in ``df`` and delete old rows for the keys in ``clear``."""
        changes = df.select(*self.schema.names).withColumn(_REMOVED, F.lit(False))
        if clear is not None and self.next_version > 0:
            tombstones = (
                clear.select(*self.key).distinct().withColumn(_REMOVED, F.lit(True))
            )
            changes = union_all([changes, tombstones])
        super().commit(version, changes)

    def upsert(
        self,
        version: int,
        df: DataFrame,
        order_by: Sequence[str],
        existing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, keeping the latest row per key by ``order_by``, not by arrival order.

        If the keys of ``df`` have already been looked up, pass the result as ``existing``.
        """
        if existing is None:
            existing = self.lookup(df.select(*self.key), before=version)
        candidates = df.select(*self.schema.names).unionByName(existing)
        self.commit(version, latest_per_key(candidates, self.key, order_by))

    def keys_written(self, since: int) -> DataFrame:
        """Return a superset of the keys written or deleted in version ``since`` or later."""
        segments = [segment for segment in self._live_layers() if segment.last >= since]
        return self._scan(segments).select(*self.key)

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(_REMOVED, BooleanType())])

    def _standing(
        self, df: DataFrame, segments: Sequence[_VersionSegment]
    ) -> DataFrame:
        if len(segments) < 2:
            return df
        # Don't aggregate the oldest segment: it supersedes nothing and is usually much the largest.
        updates = df.filter(F.col(_VERSION) > segments[0].last)
        latest_versions = updates.groupBy(*self.key).agg(
            F.max(_VERSION).alias("_newest")
        )
        joined = join_skewed(df, latest_versions, self.key, "left")
        return joined.filter(
            F.col("_newest").isNull() | (F.col(_VERSION) == F.col("_newest"))
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return super()._visible(df.filter(~F.col(_REMOVED)))
