"""Cancellation cost trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlapse.operators import periods, trailing
from orderlapse.operators.classify import cancelled_lines
from orderlapse.operators.daily import daily_cost_by_reason
from orderlapse.params import ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.reporting import Reports
from orderlapse.sources.tables import Sources


def year_over_year_aligned(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compare each fiscal week with the same week number of the prior year."""
    tables = Sources.in_folder(spark, folder)
    return periods.compare_year_over_year(
        Reports(tables, params).cancelled_orders_week()
    )


def trailing_cost_calendar_days(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute 12-week and 4-week trailing means over calendar days, with missing days as zero."""
    tables = Sources.in_folder(spark, folder)
    return trailing.compute_calendar_day_variance(
        cancelled_lines(tables.items, params), params
    )


def cost_spike_episodes(
    spark: SparkSession,
    folder: str,
    params: ReportParams = PINNED_PARAMS,
    spike_factor: float = 1.5,
) -> DataFrame:
    """Find consecutive days on which a reason's cost spiked above its trailing mean."""
    tables = Sources.in_folder(spark, folder)
    daily_costs = daily_cost_by_reason(cancelled_lines(tables.items, params))
    return trailing.find_spike_episodes(daily_costs, params, spike_factor)


def fiscal_rollup_by_reason(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Roll up cost, lines and distinct orders by week, period, year and grand total.

    Each level is reported per reason and across all reasons.
    """
    tables = Sources.in_folder(spark, folder)
    return periods.compute_fiscal_rollup(
        cancelled_lines(tables.items, params), tables.calendar
    )


def fiscal_to_date_cost(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute week-, period- and year-to-date cost for each day and reason."""
    tables = Sources.in_folder(spark, folder)
    return periods.compute_to_date_costs(
        cancelled_lines(tables.items, params), tables.calendar
    )


def weekly_reason_mix(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Pivot each fiscal week's cost by reason and identify the highest-cost reason."""
    tables = Sources.in_folder(spark, folder)
    return periods.compute_weekly_reason_mix(
        cancelled_lines(tables.items, params), tables.calendar
    )


def cancellation_development(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute cumulative cancelled cost by day for each weekly order cohort."""
    tables = Sources.in_folder(spark, folder)
    return periods.compute_cost_development(tables.items, tables.calendar, params)


def weekly_amount_bridge(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Decompose weekly year-over-year change into volume, cancellation rate and order value."""
    return periods.compute_amount_bridge(year_over_year_aligned(spark, folder, params))
