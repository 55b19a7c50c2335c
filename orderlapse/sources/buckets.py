"""Stored tables partitioned into buckets, so updates read and write only the affected buckets."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright
from pyspark.sql.types import StructType

from orderlapse.sources.filesystem import glob_paths
from orderlapse.sources.stored import StoredTable

# These define the storage layout. Changing either requires rebuilding the stored tables.
LINE_RANGE_BITS = 16
NUM_LINE_BUCKETS = 4096


def line_bucket() -> Column:
    """Return the bucket ID expression for an order line.

    Ranges of consecutive IDs share a bucket because changes mostly affect lines of the same age.
    Ranges are assigned round-robin, so the bucket count is bounded regardless of the ID values.
    """
    return pmod(shiftright("line_id", LINE_RANGE_BITS), lit(NUM_LINE_BUCKETS))


class _BucketedTableBase(StoredTable):
    """Base class for versioned tables partitioned by the integer expression ``bucket``."""

    def __init__(
        self, spark: SparkSession, path: str, bucket: Column, schema: StructType
    ) -> None:
        super().__init__(spark, path, schema)
        self._bucket = bucket
        self._columns = schema

    def touched(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        return [row[0] for row in df.select(self._bucket).distinct().collect()]

    def write(
        self, df: DataFrame, buckets: Collection[int] = (), version: int | None = None
    ) -> DataFrame:
        """Write ``df`` as a version that includes ``buckets``, even if empty, and read it back."""
        folder = self._new_folder(version)
        for bucket in buckets:
            folder.add_subfolder(f"bucket={bucket}")
        bucketed_df = df.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
        self._write(bucketed_df, folder.path, ["bucket"])
        return self._read(
            [path for _, path in self._parts_of(folder.path)], self._columns
        )

    def _parts(self, after: int, before: int | None) -> list[tuple[int, str]]:
        """List (bucket, path) pairs for versions strictly between the bounds, oldest first."""
        folders = (
            folder
            for version, folder in self.versions(before).items()
            if version > after
        )
        return [partition for folder in folders for partition in self._parts_of(folder)]

    def _parts_of(self, folder: str) -> list[tuple[int, str]]:
        names = glob_paths(self.spark, folder, "bucket=*")
        return [
            (int(name.removeprefix("bucket=")), f"{folder}/{name}") for name in names
        ]


class BucketedTable(_BucketedTableBase):
    """A table that reads each bucket from the latest version containing it."""

    def read(
        self, buckets: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``buckets`` (all by default), optionally as they were prior to version ``before``."""
        latest_paths = dict(self._parts(-1, before))
        selected = (
            latest_paths.keys()
            if buckets is None
            else latest_paths.keys() & set(buckets)
        )
        return self._read(
            [latest_paths[bucket] for bucket in sorted(selected)], self._columns
        )

    def _still_needed(self, before: int) -> Collection[str]:
        return {
            path.rpartition("/")[0] for path in dict(self._parts(-1, before)).values()
        }


class BucketedLog(_BucketedTableBase):
    """An append-only bucketed table whose rows are the union of all its versions."""

    def buckets(self, after: int, before: int) -> set[int]:
        """Return the buckets written by versions strictly between ``after`` and ``before``."""
        return {bucket for bucket, _ in self._parts(after, before)}

    def read(self, buckets: Collection[int], after: int, before: int) -> DataFrame:
        """Read rows appended to ``buckets`` by versions strictly between ``after`` and ``before``."""
        selected = set(buckets)
        paths = [
            path for bucket, path in self._parts(after, before) if bucket in selected
        ]
        return self._read(paths, self._columns)
