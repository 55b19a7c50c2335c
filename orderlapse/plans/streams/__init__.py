"""Entry points that run each streaming job until all available input is processed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlapse.params import ReportParams
from orderlapse.plans import AFTER_CHANGES_PARAMS, PINNED_PARAMS
from orderlapse.sources.scratch import create_scratch_folder
from orderlapse.sources.tables import Sources
from orderlapse.streaming.corrections import CorrectedCostStream
from orderlapse.streaming.lines import CancelledAfterPackingStream, CancelledLinesStream
from orderlapse.streaming.monitors import BurstStream, IntradayCostStream
from orderlapse.streaming.reports import (
    AmountReportStream,
    MainReportStream,
    SummaryReportStream,
)


def stream_cancelled_lines(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Classify order lines as they arrive and append the cancelled ones."""
    tables = Sources.in_folder(spark, folder)
    return CancelledLinesStream(
        tables, create_scratch_folder(spark, "stream"), params
    ).catch_up()


def stream_main_report(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Incrementally update the daily cost report and its trailing means."""
    tables = Sources.in_folder(spark, folder)
    return MainReportStream(
        tables, create_scratch_folder(spark, "stream"), params
    ).catch_up()


def stream_amount_ordershare(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Incrementally update daily amounts and order shares from lines and headers."""
    tables = Sources.in_folder(spark, folder)
    return AmountReportStream(
        tables, create_scratch_folder(spark, "stream"), params
    ).catch_up()


def stream_week_report(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Incrementally update the weekly report and its prior-year columns from lines and headers."""
    tables = Sources.in_folder(spark, folder)
    return SummaryReportStream(
        tables, create_scratch_folder(spark, "stream"), params
    ).catch_up()


def stream_cost_from_changes(
    spark: SparkSession, folder: str, params: ReportParams = AFTER_CHANGES_PARAMS
) -> DataFrame:
    """Incrementally update daily cost by reason from the change log."""
    tables = Sources.in_folder(spark, folder)
    return CorrectedCostStream(
        tables, create_scratch_folder(spark, "stream"), params
    ).catch_up()


def stream_cancelled_after_packing(
    spark: SparkSession,
    folder: str,
    within_days: int = 28,
    num_salts: int = CancelledAfterPackingStream.salts,
) -> DataFrame:
    """Flag lines cancelled after packing so the items can be restocked."""
    tables = Sources.in_folder(spark, folder)
    output_path = create_scratch_folder(spark, "stream")
    stream = CancelledAfterPackingStream(
        tables, output_path, within=timedelta(within_days), salts=num_salts
    )
    return stream.catch_up()


def stream_intraday_cost(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Aggregate cancelled cost by reason over a one-hour window that slides every 15 minutes."""
    tables = Sources.in_folder(spark, folder)
    return IntradayCostStream(
        tables, create_scratch_folder(spark, "stream"), params
    ).catch_up()


def stream_store_cancellation_bursts(
    spark: SparkSession, folder: str, gap_minutes: int = 30, min_lines: int = 5
) -> DataFrame:
    """Detect cancellation bursts per store, such as an outage or a cleanup of uncollected orders."""
    tables = Sources.in_folder(spark, folder)
    output_path = create_scratch_folder(spark, "stream")
    return BurstStream(
        tables, output_path, gap_minutes=gap_minutes, min_lines=min_lines
    ).catch_up()
