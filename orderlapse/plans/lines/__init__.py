"""Classified order lines and the daily metrics used to build the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlapse.functions import labels
from orderlapse.operators import classify, daily
from orderlapse.operators.fiscal import FISCAL_WEEK, with_fiscal_columns
from orderlapse.operators.trailing import with_trailing_variance
from orderlapse.params import ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.sources.tables import Sources


def cancelled_lines(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Return each cancelled order line with its cost, date and reason."""
    tables = Sources.in_folder(spark, folder)
    return classify.cancelled_lines(tables.items, params)


def classify_home_delivery(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Classify home delivery rejections as upfront or store, including the minutes to rejection."""
    tables = Sources.in_folder(spark, folder)
    return classify.home_delivery_lines(tables.items, params)


def classify_click_collect(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Classify rejected click-and-collect lines as cancelled or switched to free delivery."""
    tables = Sources.in_folder(spark, folder)
    return classify.click_collect_lines(tables.items, params)


def classify_not_collected(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Return lines that were cancelled after becoming ready for collection."""
    tables = Sources.in_folder(spark, folder)
    return classify.not_collected_lines(tables.items, params)


def daily_cost_by_reason(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Sum cancelled cost per day and reason."""
    tables = Sources.in_folder(spark, folder)
    return daily.daily_cost_by_reason(classify.cancelled_lines(tables.items, params))


def daily_amount_split(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Split each day's cancelled amount into store and upfront amounts."""
    tables = Sources.in_folder(spark, folder)
    return daily.compute_daily_amount_split(
        classify.cancelled_lines(tables.items, params)
    )


def daily_packed_orders(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Count distinct orders packed per day, the denominator of the store share."""
    tables = Sources.in_folder(spark, folder)
    return daily.daily_packed_orders(tables.headers, params)


def daily_created_orders(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Count distinct orders created per day, the denominator of the upfront share."""
    tables = Sources.in_folder(spark, folder)
    return daily.daily_created_orders(tables.headers, params)


def daily_order_totals(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute the daily cancelled orders, packed orders and amount that feed the weekly report."""
    tables = Sources.in_folder(spark, folder)
    lines = classify.cancelled_lines(tables.items, params)
    return daily.compute_daily_order_totals(lines, tables.headers, params)


def trailing_variance(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compare daily cost per reason to its trailing means; no fiscal calendar is required."""
    tables = Sources.in_folder(spark, folder)
    costs = daily.daily_cost_by_reason(classify.cancelled_lines(tables.items, params))
    return with_trailing_variance(costs, params)


def fiscal_calendar_join(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Return each cancelled line with its fiscal year, period, week and week end date."""
    tables = Sources.in_folder(spark, folder)
    lines = classify.cancelled_lines(tables.items, params)
    return with_fiscal_columns(lines, tables.calendar).select(
        *lines.columns, *FISCAL_WEEK, "week_end"
    )


def fiscal_labels(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Return all report labels for each fiscal week that has a cancellation."""
    tables = Sources.in_folder(spark, folder)
    dates = classify.cancelled_lines(tables.items, params).select("cancelled_date")
    weeks = (
        with_fiscal_columns(dates, tables.calendar).drop("cancelled_date").distinct()
    )
    return weeks.select(
        *FISCAL_WEEK,
        labels.date_range(),
        labels.fy_period_week(),
        labels.period_week(),
        labels.period_number(),
    )
