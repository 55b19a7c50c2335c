"""Order-level cancellation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlapse.operators import orders
from orderlapse.operators.classify import cancelled_lines
from orderlapse.params import ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.sources.tables import Sources


def order_cancellation_outcomes(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Report whether each affected order was fully or partially cancelled, and why."""
    tables = Sources.in_folder(spark, folder)
    return orders.compute_order_outcomes(tables.items, params)


def top_cancelled_orders(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Return the top ten orders by cancelled cost in each fiscal week."""
    tables = Sources.in_folder(spark, folder)
    return orders.rank_top_orders(
        cancelled_lines(tables.items, params), tables.calendar
    )


def time_to_cancel_percentiles(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute percentiles of the time from order to cancellation, per period and reason."""
    tables = Sources.in_folder(spark, folder)
    return orders.compute_wait_percentiles(tables.items, tables.calendar, params)


def audit_sample_by_reason(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Draw a reproducible random sample of orders per period and reason for manual review."""
    tables = Sources.in_folder(spark, folder)
    return orders.sample_orders_for_audit(
        cancelled_lines(tables.items, params), tables.calendar
    )
