"""Apply a delivered fiscal calendar and restate the weekly report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlapse.operators.activity import PACKED
from orderlapse.operators.changes import upsert
from orderlapse.operators.classify import cancelled_lines
from orderlapse.operators.daily import aggregate_daily_cancellations, join_daily_volumes
from orderlapse.operators.fiscal import split_valid_calendar_rows
from orderlapse.operators.reports import build_weekly_report
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.sources.schemas import CALENDAR
from orderlapse.sources.stored import OverwriteTable
from orderlapse.sources.tables import Sources


def update_calendar(sources: Sources, output: str) -> DataFrame:
    """Upsert the delivered calendar's valid dates into ``<output>/dim_date`` and return the table.

    Rows for invalid dates are written to ``<output>/calendar_quarantine`` with their errors.
    """
    accepted_df, rejected_df = split_valid_calendar_rows(sources.delivered_calendar)
    OverwriteTable(sources.spark, f"{output}/calendar_quarantine").replace(rejected_df)
    calendar_table = OverwriteTable(sources.spark, f"{output}/{CALENDAR}")
    existing_df = (
        calendar_table.read() if calendar_table.versions() else sources.calendar
    )
    return calendar_table.replace(upsert(existing_df, accepted_df, ["calendar_date"]))


def restate_weeks(
    sources: Sources, output: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Update the calendar, then use it to rebuild and overwrite the stored weekly report."""
    calendar_df = update_calendar(sources, output)
    cancellations_df = aggregate_daily_cancellations(
        cancelled_lines(sources.items, params)
    )
    daily_metrics_df = join_daily_volumes(
        cancellations_df, sources.headers, params, [PACKED]
    )
    report_table = OverwriteTable(sources.spark, f"{output}/cancelled_orders_week")
    return report_table.replace(build_weekly_report(daily_metrics_df, calendar_df))
