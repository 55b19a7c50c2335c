"""End-to-end job that ingests source data and publishes the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from orderlapse.functions.bounds import as_of_date
from orderlapse.jobs.ingest import ingest_landing
from orderlapse.jobs.merge import merge_changes
from orderlapse.jobs.publish import publish_reports
from orderlapse.jobs.restate import update_calendar
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.reporting import REPORT_NAMES
from orderlapse.session import run_concurrently
from orderlapse.sources.schemas import CALENDAR, ITEMS, SCHEMAS
from orderlapse.sources.stored import OverwriteTable
from orderlapse.sources.tables import STORED_PREFIX, Sources


def update_and_publish(
    sources: Sources, output_path: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Ingest landed order lines, the change log and the calendar, then publish the reports.

    All six sources are validated before anything is written. Rejected records and calendar rows are
    quarantined, the order line and calendar tables under ``output_path`` are updated, and all seven
    reports are built from that snapshot. Every step skips completed work, so the job can be rerun
    or resumed, and source data can arrive across multiple runs in any order.

    The final write commits the run by saving a manifest to ``<output_path>/finished_run`` with each
    report's name, row count, amount, table version and ``as_of``. The manifest is also returned,
    and :func:`read_committed_report` uses it to look up report versions.
    """
    spark = sources.spark
    params = params.pinned(sources.spark)
    sources.check(*SCHEMAS)
    steps = (
        lambda: merge_changes(
            sources, output_path, ingest_landing(sources, output_path).accepted
        ),
        lambda: update_calendar(sources, output_path),
    )
    run_concurrently(spark, lambda step: step(), steps)

    stored_locations = {
        table: f"{STORED_PREFIX}{output_path}/{table}" for table in (ITEMS, CALENDAR)
    }
    published_df = publish_reports(
        Sources(spark, {**sources.places, **stored_locations}), output_path, params
    )
    versions = [
        OverwriteTable(spark, f"{output_path}/{name}").latest_version()
        for name in REPORT_NAMES
    ]
    version_col = map_from_arrays(lit(list(REPORT_NAMES)), lit(versions))[
        col("report_name")
    ]
    manifest_df = published_df.withColumns(
        {"version": version_col, "as_of": as_of_date(params)}
    )
    return _runs(spark, output_path).replace(manifest_df)


def read_committed_report(
    spark: SparkSession, output_path: str, name: str
) -> DataFrame:
    """Read a report as of the last committed run, ignoring any later uncommitted writes."""
    [entry] = (
        _runs(spark, output_path).read().filter(col("report_name") == name).collect()
    )
    return OverwriteTable(spark, f"{output_path}/{name}").read(before=entry.version + 1)


def _runs(spark: SparkSession, output_path: str) -> OverwriteTable:
    return OverwriteTable(spark, f"{output_path}/finished_run")
