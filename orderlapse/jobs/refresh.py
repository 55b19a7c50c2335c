"""Refresh the main report incrementally, without rescanning the full history."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlapse.functions.bounds import as_of_date
from orderlapse.functions.clock import timestamp_ntz_literal
from orderlapse.operators.changes import upsert
from orderlapse.operators.classify import classify_lines_with_reported_from
from orderlapse.operators.daily import DATE_REASON_KEYS, daily_cost_by_reason
from orderlapse.operators.reports import build_main_report
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.sources.schemas import ITEMS, SourceError
from orderlapse.sources.stored import OverwriteTable
from orderlapse.sources.tables import Sources

RUN_DATE_FORMAT = "%Y%m%d"

log = logging.getLogger(__name__)


def refresh_main_report(
    sources: Sources, output: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Bring the main report in ``<output>/incremental`` up to ``as_of``.

    Only the rows loaded since the last run are taken. Late ones correct their own date and the
    trailing means after it. The report rows that a run adds or changes are kept as
    ``changed_rows``, for whoever holds a copy of the report, and are upserted by date and reason.

    Every table is versioned by the run's date, and the report is written last: its newest
    version is the record of the last finished run, and an unfinished run is never built upon.
    A run for that date or an earlier one changes nothing.

    The line table must only ever gain rows. The copy that ``merge`` keeps is therefore refused:
    a changed line would count with its old amount and its new one.
    """
    if sources.is_stored(ITEMS):
        raise SourceError(
            f"refresh cannot take back what changed in the stored copy of {ITEMS}; "
            "publish from it, or run the corrected_daily_cost stream"
        )
    params = params.pinned(sources.spark)
    report_table, changes_table, costs_table = (
        OverwriteTable(sources.spark, f"{output}/incremental/{name}")
        for name in ("cancelled_orders_main", "changed_rows", "loaded_costs")
    )
    current_run = int(params.as_of.strftime(RUN_DATE_FORMAT))
    last_run = report_table.latest_version()
    if last_run and last_run >= current_run:
        log.info("nothing to do: run %s is already finished", last_run)
        return report_table.read()

    costs_df = _get_incremental_costs(last_run, sources.items, params)
    if last_run:
        costs_df = costs_df.unionByName(costs_table.read(before=last_run + 1))
    totals_df = costs_table.replace(
        daily_cost_by_reason(costs_df, by=["reported_from"]), current_run
    )

    reportable_df = totals_df.filter(col("reported_from") <= as_of_date(params))
    report_df = build_main_report(
        daily_cost_by_reason(reportable_df), sources.calendar, params
    )
    if last_run:
        existing_df = report_table.read(schema=report_df.schema)
        report_df = upsert(
            existing_df,
            changes_table.replace(report_df.subtract(existing_df), current_run),
            DATE_REASON_KEYS,
        )
    return report_table.replace(report_df, current_run)


def _get_incremental_costs(
    last_run: int | None, items_df: DataFrame, params: ReportParams
) -> DataFrame:
    """Return the costs of new lines, including those past the cutoff so no row is read twice."""
    is_new = col("loaded_at") < timestamp_ntz_literal(params.as_of)
    if last_run:
        is_new &= col("loaded_at") >= timestamp_ntz_literal(
            datetime.strptime(str(last_run), RUN_DATE_FORMAT)
        )
    lines_df = classify_lines_with_reported_from(items_df.filter(is_new), params)
    return lines_df.select("reported_from", *DATE_REASON_KEYS, "cost")
