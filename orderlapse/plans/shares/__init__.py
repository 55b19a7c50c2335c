"""Additional order share metrics, and the backlog between order creation and packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlapse.operators import shares
from orderlapse.operators.classify import cancelled_lines
from orderlapse.params import ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.sources.tables import Sources


def amount_ordershare_all_days(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Return the combined daily report, including days with only store or only upfront metrics."""
    tables = Sources.in_folder(spark, folder)
    return shares.compute_shares_for_all_days(
        cancelled_lines(tables.items, params), tables.headers, params
    )


def weekly_distinct_ordershare(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute the weekly order share from distinct orders, including every packing day."""
    tables = Sources.in_folder(spark, folder)
    lines = cancelled_lines(tables.items, params)
    return shares.compute_weekly_distinct_share(
        lines, tables.headers, tables.calendar, params
    )


def rolling_distinct_ordershare(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute rolling 28-day and 84-day order shares for every date from distinct orders."""
    tables = Sources.in_folder(spark, folder)
    lines = cancelled_lines(tables.items, params)
    return shares.compute_rolling_distinct_share(lines, tables.headers, params)


def cohort_cancellation_rate(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute the share of orders with a cancellation for each creation date cohort."""
    tables = Sources.in_folder(spark, folder)
    return shares.compute_cohort_rates(
        cancelled_lines(tables.items, params), tables.headers, params
    )


def daily_packing_backlog(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Count orders created but not yet packed at the end of each day."""
    tables = Sources.in_folder(spark, folder)
    return shares.compute_packing_backlog(tables.headers, params)
