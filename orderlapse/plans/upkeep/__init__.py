"""Entry points for the maintenance jobs that ingest, merge, restate and export data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlapse.jobs import (
    backfill,
    export,
    history,
    ingest,
    merge,
    refresh,
    restate,
    update,
)
from orderlapse.params import ReportParams
from orderlapse.plans import AFTER_CHANGES_PARAMS, PINNED_PARAMS
from orderlapse.sources.scratch import create_scratch_folder
from orderlapse.sources.tables import Sources


def ingest_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landing table, quarantine invalid records, and return the valid, typed ones."""
    tables = Sources.in_folder(spark, folder)
    return ingest.ingest_landing(
        tables, create_scratch_folder(spark, "ingest")
    ).accepted


def merge_order_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the full change log into the order lines and return the result."""
    tables = Sources.in_folder(spark, folder)
    return merge.merge_changes(tables, create_scratch_folder(spark, "merge")).drop(
        "loaded_at"
    )


def order_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each order line with its validity interval (SCD Type 2)."""
    tables = Sources.in_folder(spark, folder)
    return history.update_history(tables, create_scratch_folder(spark, "history"))


def update_and_publish_reports(
    spark: SparkSession, folder: str, params: ReportParams = AFTER_CHANGES_PARAMS
) -> DataFrame:
    """Load all incoming data, publish the seven reports, and return the stored summary."""
    output_path = create_scratch_folder(spark, "update")
    update.update_and_publish(Sources.in_folder(spark, folder), output_path, params)
    return update.read_committed_report(spark, output_path, "cancelled_orders_summary")


def restate_weeks_on_new_calendar(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Merge the staged calendar into the current one and return the restated weekly report."""
    tables = Sources.in_folder(spark, folder)
    return restate.restate_weeks(
        tables, create_scratch_folder(spark, "restate"), params
    )


def refresh_main_incrementally(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Run three weekly refreshes, ending on ``as_of``, and return the stored main report."""
    tables = Sources.in_folder(spark, folder)
    output_path = create_scratch_folder(spark, "refresh")
    for weeks_ago in (2, 1):
        run_date = params.pinned(spark).as_of - timedelta(weeks=weeks_ago)
        refresh.refresh_main_report(tables, output_path, params.on(run_date))
    return refresh.refresh_main_report(tables, output_path, params)


def backfill_weekly_snapshots(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Backfill weekly report snapshots for the first of each month of the year, up to ``as_of``."""
    tables = Sources.in_folder(spark, folder)
    as_of = params.pinned(spark).as_of
    month_starts = [date(as_of.year, month, 1) for month in range(1, as_of.month + 1)]
    return backfill.backfill_snapshots(
        tables, create_scratch_folder(spark, "backfill"), month_starts, params
    )


def export_cancelled_lines_by_period(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Export the classified lines partitioned by fiscal period and return the export manifest."""
    tables = Sources.in_folder(spark, folder)
    exported = export.export_lines(
        tables, create_scratch_folder(spark, "export"), params
    )
    return export.build_export_manifest(exported)
