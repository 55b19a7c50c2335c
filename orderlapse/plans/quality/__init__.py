"""Data quality issues in the source tables and their impact on the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlapse.operators import fiscal, landing, quality, sensitivity
from orderlapse.params import ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.sources.tables import Sources


def landing_faults(spark: SparkSession, folder: str) -> DataFrame:
    """List every invalid field in the rejected landing records."""
    tables = Sources.in_folder(spark, folder)
    return landing.find_field_errors(tables.landing)


def audit_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates, missing costs, out-of-order timestamps and broken source references."""
    tables = Sources.in_folder(spark, folder)
    return quality.audit_sources(tables.items, tables.headers, tables.calendar)


def validate_fiscal_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """List validation errors in the raw fiscal calendar by date."""
    tables = Sources.in_folder(spark, folder)
    return fiscal.find_calendar_errors(tables.delivered_calendar)


def late_row_restatements(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Find daily metrics that changed after they were first reported, and by how much."""
    tables = Sources.in_folder(spark, folder)
    return sensitivity.find_late_restatements(tables.items, params)


def daily_cost_counted_once(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Measure how much reloaded duplicates and lines with two reasons inflate the daily cost."""
    tables = Sources.in_folder(spark, folder)
    return sensitivity.compute_deduplicated_cost(tables.items, params)


def unclassified_cancellations(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Find cancelled lines that match none of the five reasons and so appear in no report."""
    tables = Sources.in_folder(spark, folder)
    return sensitivity.find_unclassified_cancellations(tables.items, params)


def upfront_threshold_sweep(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Measure how the upfront/store split varies with the threshold and minute mode."""
    tables = Sources.in_folder(spark, folder)
    return sensitivity.sweep_upfront_threshold(tables.items, params)


def reasons_changed_by_spelling(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute the cost misclassified or unclassified due to whitespace, case or leading zeros."""
    tables = Sources.in_folder(spark, folder)
    return sensitivity.compute_normalization_impact(tables.items, params)
