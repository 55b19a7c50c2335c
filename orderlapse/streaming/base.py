"""Base classes for streaming jobs: startup, checkpoint recovery and sinks.

Rows can arrive days or weeks late and must still be counted, so no job sets a watermark. State is
stored on disk in RocksDB and backed up with the checkpoint in the job's output directory.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.sources.buckets import BucketedTable
from orderlapse.sources.stored import OverwriteTable
from orderlapse.sources.tables import Sources

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state store preallocates megabytes of disk, however little data it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Number of superseded table versions to retain for readers that are still using them.
EXTRA_RETAINED_VERSIONS = 10

_START_LOCK = threading.Lock()


@dataclass
class StreamJob(ABC):
    """A job that streams from the sources into the table ``<output>/live/<table_name>``.

    Restarting with the same ``output`` resumes from the checkpoint without data loss or duplicates.
    A stream reads each row only once, so a rolling date cutoff would permanently drop today's
    rows. No cutoff is therefore applied unless a fixed ``as_of`` is set.
    """

    table_name: ClassVar[str]

    sources: Sources
    output: str
    params: ReportParams = DEFAULT_PARAMS
    files_per_batch: int = 1000

    def __post_init__(self) -> None:
        if not self.params.as_of:
            self.params = self.params.without_cutoff()

    @property
    def path(self) -> str:
        """The output table path. The checkpoint and intermediate tables are stored alongside it."""
        return f"{self.output}/live/{self.table_name}"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer().option("checkpointLocation", f"{self.path}_checkpoint")
        with _START_LOCK, _apply_default_conf(self.sources.spark, STATE_STORE_CONF):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    @abstractmethod
    def _rows(self) -> DataFrame:
        """Build the streaming DataFrame."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""

    def _stream(self, table: str) -> DataFrame:
        return self.sources.stream(
            table, {"maxFilesPerTrigger": str(self.files_per_batch)}
        )


class AppendJob(StreamJob):
    """An append-only job. Spark's file sink writes each row exactly once."""

    def read(self) -> DataFrame:
        return self.sources.spark.read.schema(self._rows().schema).parquet(self.path)

    def _writer(self) -> DataStreamWriter:
        return self._rows().writeStream.format("parquet").option("path", self.path)


class UpsertJob(StreamJob):
    """A job that upserts rows into versioned tables.

    Batch n reads its tables as they were before version n and writes version n, so replaying a
    batch after a restart is idempotent.
    """

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _apply(self, batch_df: DataFrame, version: int) -> None:
        """Merge a micro-batch's new and updated rows into the stored tables."""

    @cached_property
    def _table(self) -> OverwriteTable | BucketedTable:
        return self._open(self.path)

    @cached_property
    def _detail(self) -> OverwriteTable | BucketedTable:
        """The intermediate table for jobs that derive their output from finer-grained rows."""
        return self._open(f"{self.path}_detail")

    def _open(self, path: str) -> OverwriteTable | BucketedTable:
        """Open the table at ``path``. By default, every batch overwrites it in full."""
        return OverwriteTable(self.sources.spark, path)

    def _writer(self) -> DataStreamWriter:
        return (
            self._rows().writeStream.outputMode("update").foreachBatch(self._run_batch)
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Version 0 is reserved for a table's initial contents, before the first batch.
        version = batch_id + 1
        self._apply(batch_df, version)
        for table in (self._table, self._detail):
            table.discard_own_versions(before=version - EXTRA_RETAINED_VERSIONS)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    Unlike the batch version, streaming ``dropDuplicates`` does no partial aggregation before the
    shuffle, so all duplicates of a hot row would go to one task. Map-side deduplication runs first
    to avoid that skew.
    """
    return deduplicate_locally(stream_df).dropDuplicates()


def deduplicate_locally(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle."""

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
