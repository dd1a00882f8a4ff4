"""Access to a directory of Parquet tables, such as the processed zone."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall import filesystem
from pitwall.specs import TABLE_SCHEMAS

Tables = Mapping[str, DataFrame]

_SUFFIX = ".parquet"
_OUTGOING, _REPLACED = "_outgoing", "_replaced"


class Lake(Mapping[str, DataFrame]):
    """Maps names to the tables under ``root``, each stored as ``<name>`` or ``<name>.parquet``.

    Tables in ``schemas`` are read with an explicit schema, which avoids a schema inference job.
    The schemas of all other tables are inferred.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType | str] = TABLE_SCHEMAS,
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.schemas = schemas

    def path(self, name: str) -> str:
        """Return the table's storage path, whether or not the table exists."""
        if not re.fullmatch(r"[^\W_][\w .-]*", name):
            raise ValueError(f"Not a table name: {name!r}")
        path = f"{self.root}/{name}"
        return path + _SUFFIX if filesystem.exists(self.spark, path + _SUFFIX) else path

    def __getitem__(self, name: str) -> DataFrame:
        candidate_paths = (self.path(name), f"{self.root}/{_OUTGOING}/{name}")
        path = next(
            (p for p in candidate_paths if filesystem.exists(self.spark, p)), None
        )
        if path is None:
            raise KeyError(f"No table {name} in {self.root}")
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(filesystem.escape_glob(path))

    def __iter__(self) -> Iterator[str]:
        children = filesystem.list_visible_children(self.spark, self.root)
        names = {
            child.removesuffix(_SUFFIX) for child in children if self._is_table(child)
        }
        names.update(
            filesystem.list_visible_children(self.spark, f"{self.root}/{_OUTGOING}")
        )
        return iter(sorted(names))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table. Other tables are untouched.

        The data is written to a staging directory and renamed into place, so ``df`` may read from
        the table it replaces. An interruption at any point leaves the old table readable. On
        completion, the old version is listed by :meth:`superseded_paths`.
        """
        path = self.path(name)
        backup_path = f"{self.root}/{_OUTGOING}/{name}"
        with filesystem.TemporaryFolder(
            self.spark, self.root, "_incoming"
        ) as staging_dir:
            df.write.parquet(f"{staging_dir}/table")
            if filesystem.exists(self.spark, path):
                self._retire(name)
                filesystem.move(self.spark, path, backup_path)
            filesystem.move(self.spark, f"{staging_dir}/table", path)
            self._retire(name)
        self.spark.catalog.refreshByPath(path)
        return self.spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))

    def superseded_paths(self) -> list[str]:
        """Return the paths of previous table versions, for a retention policy to expire."""
        folder = f"{self.root}/{_REPLACED}"
        return [
            f"{folder}/{name}"
            for name in filesystem.list_visible_children(self.spark, folder)
        ]

    def sql_session(self, names: Iterable[str] | None = None) -> SparkSession:
        """Create a session with the same config and the named tables (default: all) as temp views.

        The session's temp views are isolated from those of the caller and of other lakes.
        """
        session = self.spark.newSession()
        settings = self.spark.conf.getAll
        for key, value in settings.items() - session.conf.getAll.items():
            try:
                session.conf.set(key, value)
            except AnalysisException as error:
                # Configs that Spark reads only at startup don't affect the caller's session either.
                if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
        tables = Lake(session, self.root, self.schemas)
        for name in self if names is None else names:
            tables[name].createTempView(f"`{name}`")
        return session

    def _retire(self, name: str) -> None:
        backup_path = f"{self.root}/{_OUTGOING}/{name}"
        if filesystem.exists(self.spark, backup_path):
            version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            filesystem.move(
                self.spark, backup_path, f"{self.root}/{_REPLACED}/{version}"
            )

    def _is_table(self, child: str) -> bool:
        path = f"{self.root}/{child}"
        return child.endswith(_SUFFIX) or filesystem.contains_file(
            self.spark, path, _SUFFIX
        )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a lake directory, in the order given."""
    lake = Lake(spark, data_dir)
    return [lake[name] for name in names]
