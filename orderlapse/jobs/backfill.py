"""Backfill point-in-time snapshots of the weekly report."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderlapse.functions.bounds import as_of_date
from orderlapse.operators.snapshots import weekly_snapshots
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.sources.scratch import materialize
from orderlapse.sources.stored import PartitionedTable
from orderlapse.sources.tables import Sources

SNAPSHOT_SCHEMA = (
    "as_of date, year int, period int, week int, date_range string, cancelled_orders bigint, "
    "total_orders bigint, cancellation_amout decimal(38,2), fy_period_week string"
)

log = logging.getLogger(__name__)


def backfill_snapshots(
    sources: Sources,
    output: str,
    as_of_dates: Collection[date],
    params: ReportParams = DEFAULT_PARAMS,
    rebuild: bool = False,
) -> DataFrame:
    """Write one snapshot per date to ``<output>/weekly_snapshots`` and return the full table.

    Completed snapshots are skipped unless ``rebuild`` is set; other dates are left untouched.
    Pending snapshots are computed in a single pass over the tables and committed individually.
    """
    schema = StructType.fromDDL(SNAPSHOT_SCHEMA)
    table = PartitionedTable(
        sources.spark, f"{output}/weekly_snapshots", ["as_of"], schema
    )
    completed = table.partitions()
    pending_dates = [
        as_of
        for as_of in as_of_dates
        if rebuild or table.partition_name(as_of) not in completed
    ]
    log.info("building %d of %d snapshots", len(pending_dates), len(as_of_dates))
    if pending_dates:
        snapshots_df = materialize(
            weekly_snapshots(
                sources.items, sources.headers, sources.calendar, pending_dates, params
            )
        )
        for as_of in sorted(set(pending_dates)):
            snapshot_df = snapshots_df.filter(
                col("as_of") == as_of_date(params.on(as_of))
            )
            table.replace_partitions(snapshot_df, also=[table.partition_name(as_of)])
    return table.read()
