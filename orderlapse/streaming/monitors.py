"""Streaming jobs for intraday cancellation monitoring."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    when,
    window,
)
from pyspark.sql.types import StructType

from orderlapse.functions.clock import minute_index
from orderlapse.functions.money import line_cost, total
from orderlapse.operators.changes import upsert
from orderlapse.operators.classify import cancelled_lines
from orderlapse.sources.buckets import BucketedTable
from orderlapse.sources.schemas import ITEMS
from orderlapse.sources.scratch import materialize
from orderlapse.streaming.base import UpsertJob

RUN_SCHEMA = (
    "str_id string, first_cancelled timestamp_ntz, last_cancelled timestamp_ntz, "
    "line_count bigint, cost decimal(38,2)"
)
BUCKET_MINUTES = 28 * 24 * 60
# Sentinel bucket ID that no timestamp maps to.
BOUNDARY_BUCKET = 999_999_999


class IntradayCostStream(UpsertJob):
    """Cancelled cost by reason in one-hour windows sliding every 15 minutes, including today."""

    table_name = "intraday_cost"

    def _rows(self) -> DataFrame:
        lines = cancelled_lines(
            self._stream(ITEMS), self.params.without_cutoff(), ["do_cancelled"]
        )
        windows = lines.groupBy(
            window("do_cancelled", "1 hour", "15 minutes"), "return_reason"
        )
        return windows.agg(
            count("*").alias("line_count"), total("cost").alias("cost")
        ).select(
            col("window.start").alias("span_start"),
            col("window.end").alias("span_end"),
            "return_reason",
            "line_count",
            "cost",
        )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        existing_df = self._table.read(version, batch_df.schema)
        self._table.replace(
            upsert(existing_df, batch_df, ["span_start", "return_reason"]), version
        )


@dataclass
class BurstStream(UpsertJob):
    """Per-store sessions of at least ``min_lines`` cancellations, at most ``gap_minutes`` apart.

    Sessions (runs) of every size are kept in an intermediate table, since a late row can extend one
    or merge two. ``session_window`` would sort all rows of the busiest store in one task. Instead,
    rows are pre-aggregated by store and time slot of ``gap_minutes``, within which a session cannot
    split, and only those aggregates are sessionized.

    Both tables have one bucket per four weeks, plus a boundary bucket for the few sessions that
    come within ``gap_minutes`` of a bucket boundary. Each batch reads and overwrites only the
    boundary bucket and the buckets of its own rows.
    """

    table_name = "cancellation_bursts"

    gap_minutes: int = 30
    min_lines: int = 5

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.gap_minutes < 1:
            raise ValueError("gap_minutes must be at least 1")

    def _rows(self) -> DataFrame:
        cancelled_at = col("do_cancelled")
        return (
            self._stream(ITEMS)
            .filter(cancelled_at.isNotNull())
            .select(
                "str_id",
                cancelled_at.alias("first_cancelled"),
                cancelled_at.alias("last_cancelled"),
                lit(1).alias("line_count"),
                line_cost().alias("cost"),
            )
        )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        slot = floor(minute_index(col("first_cancelled")) / self.gap_minutes)
        slot_totals = materialize(_merge_runs(batch_df.withColumn("run", slot)))
        endpoint_buckets = array(
            _time_bucket("first_cancelled"), _time_bucket("last_cancelled")
        )
        affected_buckets = [
            BOUNDARY_BUCKET,
            *(
                row[0]
                for row in slot_totals.select(explode(endpoint_buckets))
                .distinct()
                .collect()
            ),
        ]
        partial_sessions = self._detail.read(
            affected_buckets, before=version
        ).unionByName(slot_totals)
        sessions = self._detail.write(
            self._chain(partial_sessions), affected_buckets, version
        )
        self._table.write(
            sessions.filter(col("line_count") >= self.min_lines),
            affected_buckets,
            version,
        )

    def _open(self, path: str) -> BucketedTable:
        start_bucket = _time_bucket("first_cancelled", -self.gap_minutes)
        in_single_bucket = start_bucket == _time_bucket(
            "last_cancelled", self.gap_minutes
        )
        bucket = when(in_single_bucket, start_bucket).otherwise(BOUNDARY_BUCKET)
        return BucketedTable(
            self.sources.spark, path, bucket, StructType.fromDDL(RUN_SCHEMA)
        )

    def _chain(self, partial_sessions: DataFrame) -> DataFrame:
        store_window = Window.partitionBy("str_id").orderBy("first_cancelled")
        previous_end = F.max("last_cancelled").over(
            store_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("first_cancelled") > previous_end + lit(
            timedelta(minutes=self.gap_minutes)
        )
        flagged_df = partial_sessions.withColumn("after_gap", is_new_session)
        return _merge_runs(
            flagged_df.withColumn("run", count_if("after_gap").over(store_window))
        )


def _time_bucket(time_col: str, shift_minutes: int = 0) -> Column:
    return floor((minute_index(col(time_col)) + shift_minutes) / BUCKET_MINUTES)


def _merge_runs(partial_sessions: DataFrame) -> DataFrame:
    sessions = partial_sessions.groupBy("str_id", "run").agg(
        F.min("first_cancelled").alias("first_cancelled"),
        F.max("last_cancelled").alias("last_cancelled"),
        F.sum("line_count").alias("line_count"),
        total("cost").alias("cost"),
    )
    return sessions.drop("run")
