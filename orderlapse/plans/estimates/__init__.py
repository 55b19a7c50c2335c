"""Approximate queries for when exact distinct counts and quantiles are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlapse.jobs.sketch import store_order_sketches
from orderlapse.operators import sketches
from orderlapse.operators.classify import cancelled_lines
from orderlapse.params import ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.sources.scratch import create_scratch_folder
from orderlapse.sources.tables import Sources


def approx_daily_ordershare(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Estimate the daily store and upfront order shares."""
    tables = Sources.in_folder(spark, folder)
    lines = cancelled_lines(tables.items, params)
    return sketches.estimate_daily_shares(lines, tables.headers, params)


def approx_orders_by_fiscal_level(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Write daily order sketches, then merge them to estimate distinct orders per fiscal level."""
    tables = Sources.in_folder(spark, folder)
    daily_sketches = store_order_sketches(
        tables, create_scratch_folder(spark, "sketches"), params
    )
    return sketches.estimate_orders_by_fiscal_level(daily_sketches, tables.calendar)


def approx_line_cost_quantiles(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Estimate quantiles of cancelled line cost per fiscal year and reason."""
    tables = Sources.in_folder(spark, folder)
    return sketches.estimate_cost_quantiles(
        cancelled_lines(tables.items, params), tables.calendar
    )


def frequent_cancelled_orders(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Find heavy-hitter order IDs per reason, such as placeholders or abnormally large orders."""
    tables = Sources.in_folder(spark, folder)
    return sketches.find_frequent_orders(cancelled_lines(tables.items, params))
