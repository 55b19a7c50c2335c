"""Versioned result tables on plain Parquet with atomic writes.

Overwriting a folder in place deletes the old rows before the new ones exist. Instead, each write
goes to a new versioned subfolder, and readers only see subfolders containing the ``_SUCCESS``
marker that Spark writes on commit. Partial writes are ignored, and reusing a version number is
safe because only the latest committed subfolder for each version is read.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderlapse.sources.filesystem import (
    UniqueFolder,
    glob_paths,
    parquet_sql_identifier,
)

# Spark's placeholder for a null value in a partition path.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

log = logging.getLogger(__name__)


class StoredTable:
    """A versioned Parquet table at ``path``. Given a ``schema``, it reads as empty until written."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: dict[UniqueFolder, int] = {}

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map each committed version below ``before`` to its folder, oldest first."""
        markers = glob_paths(self.spark, self.path, "v[0-9]*-*/_SUCCESS")
        names = (marker.split("/")[0] for marker in markers)
        commits = sorted((int(name[1:].split("-")[0]), name) for name in names)
        return {
            n: f"{self.path}/{name}"
            for n, name in commits
            if before is None or n < before
        }

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version number below ``before``, if any."""
        return max(self.versions(before), default=None)

    def discard_own_versions(self, before: int) -> None:
        """Delete unreferenced versions below ``before``, but only those written by this instance."""
        expired = [
            folder for folder, version in self._written.items() if version < before
        ]
        referenced = self._still_needed(before) if expired else ()
        for folder in expired:
            if folder.path not in referenced:
                folder.remove()
                del self._written[folder]

    def _still_needed(self, before: int) -> Collection[str]:
        """Return the folders of versions below ``before`` that later versions depend on."""
        return ()

    def _new_folder(self, version: int | None = None) -> UniqueFolder:
        if version is None:
            version = max(self.versions(), default=-1) + 1
        folder = UniqueFolder(self.spark, self.path, f"v{version:08d}-{time.time_ns()}")
        self._written[folder] = version
        return folder

    def _write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(folder, mode="append")
        self.schema = df.schema
        log.info("stored %s", folder)

    def _read(
        self, folders: Sequence[str], schema: StructType | None = None, **options: str
    ) -> DataFrame:
        schema = schema or self.schema
        reader = self.spark.read.options(**options)
        if folders and schema:
            return reader.schema(schema).parquet(*folders).select(*schema.names)
        if folders:
            return reader.parquet(*folders)
        if schema:
            # The filter tells the optimizer the relation is empty, so it can eliminate joins to it.
            return self.spark.createDataFrame([], schema).filter(lit(False))
        raise FileNotFoundError(f"no finished table at {self.path}")


class OverwriteTable(StoredTable):
    """A table in which each version is a full snapshot."""

    def read(
        self, before: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the latest snapshot, optionally below version ``before`` or projected to ``schema``."""
        return self._read(list(self.versions(before).values())[-1:], schema)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        folder = self._new_folder(version).path
        self._write(df, folder)
        return self._read([folder])

    def current_folder(self) -> str:
        """Return the Parquet folder of the latest committed version."""
        folders = list(self.versions().values())
        if not folders:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return folders[-1]

    def expose(self, view_name: str) -> None:
        """Create or replace a permanent catalog view over the current version for SQL consumers."""
        identifier = parquet_sql_identifier(self.spark, self.current_folder())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM {identifier}"
        )


class AppendOnlyTable(StoredTable):
    """A table whose rows are the union of all its versions."""

    def read(self, after: int = -1, before: int | None = None) -> DataFrame:
        """Read the full table, or only the versions strictly between ``after`` and ``before``."""
        return self._read(
            [folder for n, folder in self.versions(before).items() if n > after]
        )

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Atomically append ``df`` and return the newly stored rows."""
        folder = self._new_folder(version).path
        self._write(df, folder)
        return self._read([folder])


class PartitionedTable(StoredTable):
    """A table partitioned by ``keys``, with each partition read from its latest version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys

    def partition_name(self, *values: object) -> str:
        """Build the partition name for numeric or date key values, e.g. ``year=2021/period=3``."""
        return "/".join(
            f"{key}={NULL_PARTITION if value is None else value}"
            for key, value in zip(self.keys, values, strict=True)
        )

    def partitions(self) -> dict[str, str]:
        """Map each partition name to the version folder containing its current rows."""
        pattern = "/".join(f"{key}=*" for key in self.keys)
        return {
            name: folder
            for folder in self.versions().values()
            for name in glob_paths(self.spark, folder, pattern)
        }

    def read(self) -> DataFrame:
        """Read the current rows. Filters on the partition keys benefit from partition pruning."""
        paths_by_version: dict[str, list[str]] = {}
        for name, folder in self.partitions().items():
            paths_by_version.setdefault(folder, []).append(f"{folder}/{name}")
        dfs = [
            self._read(paths, basePath=folder)
            for folder, paths in paths_by_version.items()
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else self._read([])

    def replace_partitions(self, df: DataFrame, also: Iterable[str] = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate any others listed in ``also``."""
        folder = self._new_folder()
        for name in also:
            folder.add_subfolder(name)
        self._write(df, folder.path, self.keys)
