"""Builders for the seven reports, all derived from daily metrics.

Batch, incremental and streaming runs differ only in how they compute the daily metrics
(see :mod:`orderlapse.operators.daily`); they all share these builders. The spelling ``amout``
in some column names is kept because dashboards depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from orderlapse.functions import labels
from orderlapse.functions.money import safe_divide, total
from orderlapse.operators.fiscal import FISCAL_WEEK, with_fiscal_columns
from orderlapse.operators.trailing import TRAILING_COLUMNS, with_trailing_variance
from orderlapse.params import DEFAULT_PARAMS, ReportParams

WEEK_KEY = (*FISCAL_WEEK, "date_range")
WEEK_MEASURES = ("cancelled_orders", "total_orders", "cancellation_amout")


def store_share() -> Column:
    """Return the daily ratio of store-cancelled orders to packed orders, which may exceed 1."""
    return safe_divide("store_orders", "packed_orders")


def upfront_share() -> Column:
    """Return the daily ratio of orders rejected upfront to created orders, which may exceed 1."""
    return safe_divide("upfront_orders", "created_orders")


def build_main_report(
    daily_costs: DataFrame, calendar: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Report daily cost by reason, with trailing means, variances and fiscal columns."""
    return with_fiscal_columns(
        with_trailing_variance(daily_costs, params), calendar
    ).select(
        *FISCAL_WEEK,
        labels.fy_period_week(),
        "cancelled_date",
        "cost",
        *TRAILING_COLUMNS,
        "return_reason",
    )


def build_store_report(daily_metrics: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report the amount and order share for each day with a store cancellation."""
    days = with_fiscal_columns(daily_metrics.filter(col("store_orders") > 0), calendar)
    return days.select(*FISCAL_WEEK, "cancelled_date", *_store_columns())


def build_upfront_report(daily_metrics: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report the amount and order share for each day with an upfront rejection."""
    days = with_fiscal_columns(
        daily_metrics.filter(col("upfront_orders") > 0), calendar
    )
    return days.select(*FISCAL_WEEK, "cancelled_date", *_upfront_columns())


def build_amount_report(daily_metrics: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report store and upfront cancellations and their totals, for days that have both."""
    days = daily_metrics.filter((col("store_orders") > 0) & (col("upfront_orders") > 0))
    total_amount = col("store_amount") + col("upfront_amount")
    return with_fiscal_columns(days, calendar).select(
        *FISCAL_WEEK,
        "cancelled_date",
        labels.fy_period_week(),
        *_store_columns(),
        *_upfront_columns(),
        total_amount.alias("total_store_upfront_cancellation_amount"),
        (store_share() + upfront_share()).alias(
            "total_store_upfront_cancellation_ordershare"
        ),
    )


def build_date_dimension(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each distinct ``cancelled_date`` in ``df`` with its fiscal columns and labels."""
    return with_fiscal_columns(df.select("cancelled_date").distinct(), calendar).select(
        "cancelled_date",
        "year",
        "week",
        "period",
        labels.period_week(),
        labels.fy_period_week(),
        labels.period_number(),
    )


def build_weekly_report(
    daily_metrics: DataFrame, calendar: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum daily metrics per fiscal week and any additional ``by`` columns.

    Because these are sums of daily rows, an order is counted once for each day on which it was
    cancelled, and orders packed on days without a cancellation are excluded.
    """
    grouped = with_fiscal_columns(daily_metrics, calendar).groupBy(
        *by, *FISCAL_WEEK, "week_end"
    )
    return grouped.agg(
        F.sum("cancelled_orders").alias("cancelled_orders"),
        F.sum("packed_orders").alias("total_orders"),
        total("cancelled_amount").alias("cancellation_amout"),
    ).select(
        *by, *FISCAL_WEEK, labels.date_range(), *WEEK_MEASURES, labels.fy_period_week()
    )


def build_summary_report(
    weekly_report: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Sort the weekly report and add prior-year measures (0 until there is enough history).

    The lag is measured in rows, not weeks, so gaps and 53-week years shift the comparison. The
    window is unpartitioned because it holds only one row per fiscal week.
    """
    window = Window.orderBy(*week_sort_order())
    prior_year_measures = (
        lag(measure, params.year_ago_rows, 0).over(window).alias(f"{measure}_ly")
        for measure in WEEK_MEASURES
    )
    summary = weekly_report.select(
        "*", *prior_year_measures, labels.period_week(), labels.period_number()
    )
    return summary.orderBy(*week_sort_order())


def week_sort_order() -> list[Column]:
    """Return ascending sort keys for weekly rows, with the off-calendar (null) row last."""
    return [col(key).asc_nulls_last() for key in WEEK_KEY]


def _store_columns() -> list[Column]:
    return [
        col("store_amount").alias("store_cancellation_amount"),
        store_share().alias("store_cancellation_ordershare"),
    ]


def _upfront_columns() -> list[Column]:
    return [
        col("upfront_amount").alias("upfront_cancellation_amout"),
        upfront_share().alias("upfront_cancellation_ordershare"),
    ]
