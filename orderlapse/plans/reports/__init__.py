"""The seven reports, each also published as a view of the same name, and their related jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlapse.jobs import publish, views
from orderlapse.params import ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.reporting import Reports
from orderlapse.session import run_concurrently
from orderlapse.sources.scratch import create_scratch_folder
from orderlapse.sources.tables import Sources


def cancelled_orders_main(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Report daily cost by reason, with its variance from the long and short trailing means."""
    tables = Sources.in_folder(spark, folder)
    return _publish_as_view(tables, params, "cancelled_orders_main")


def store_cancellation_ordershare(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Report daily store cancellations as an amount and as a share of packed orders."""
    tables = Sources.in_folder(spark, folder)
    return _publish_as_view(tables, params, "store_cancellation_ordershare")


def upfront_cancellation_ordershare(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Report daily upfront rejections as an amount and as a share of created orders."""
    tables = Sources.in_folder(spark, folder)
    return _publish_as_view(tables, params, "upfront_cancellation_ordershare")


def cancelled_amount_ordershare(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Report store and upfront metrics for the days that have both."""
    tables = Sources.in_folder(spark, folder)
    return _publish_as_view(tables, params, "cancelled_amount_ordershare")


def cancelled_orders_dim(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Return the cancellation date dimension, with labels for filtering the other reports."""
    tables = Sources.in_folder(spark, folder)
    return _publish_as_view(tables, params, "cancelled_orders_dim")


def cancelled_orders_week(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Report cancelled orders, packed orders and cancelled amount per fiscal week."""
    tables = Sources.in_folder(spark, folder)
    return _publish_as_view(tables, params, "cancelled_orders_week")


def cancelled_orders_summary(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Return the weekly report with prior-year metrics."""
    tables = Sources.in_folder(spark, folder)
    return _publish_as_view(tables, params, "cancelled_orders_summary")


def register_report_views(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Register all seven views and describe the schemas they expose to consumers."""
    tables = Sources.in_folder(spark, folder)
    return views.describe_views_single_scan(
        tables, params, views.register_views(tables, params)
    )


def publish_all_reports(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Write all seven reports and return their row counts and amounts."""
    tables = Sources.in_folder(spark, folder)
    return publish.publish_reports(
        tables, create_scratch_folder(spark, "reports"), params
    )


def reconcile_reports(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Write five reports and reconcile their amounts per fiscal week."""
    tables = Sources.in_folder(spark, folder)
    output_folder = create_scratch_folder(spark, "reports")
    publish.publish_reports(tables, output_folder, params, publish.RECONCILED_REPORTS)
    return publish.reconcile_published(spark, output_folder)


def _publish_as_view(tables: Sources, params: ReportParams, name: str) -> DataFrame:
    """Return the report, concurrently registering it as a view over the source tables."""
    tasks = (
        lambda: Reports(tables, params)[name],
        lambda: views.register_views(tables, params, names=[name]),
    )
    return run_concurrently(tables.spark, lambda task: task(), tasks)[0]
