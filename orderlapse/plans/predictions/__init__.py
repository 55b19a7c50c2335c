"""Queries that run the risk, forecasting, clustering and detection models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlapse.models import anomalies, forecast, peers, risk, shifts
from orderlapse.operators.classify import cancelled_lines
from orderlapse.params import ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.sources.tables import Sources


def order_cancellation_risk(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Predict each recent order's cancellation probability from features known at checkout."""
    tables = Sources.in_folder(spark, folder)
    return risk.cancellation_risk(
        tables.items, _get_training_cutoff(spark, params), params
    )


def not_collected_risk(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Predict the probability that each recent collection shipment goes uncollected."""
    tables = Sources.in_folder(spark, folder)
    return risk.non_collection_risk(
        tables.items, _get_training_cutoff(spark, params), params
    )


def daily_cost_forecast(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Forecast four weeks of daily cost per reason, alongside actuals and the trailing mean."""
    tables = Sources.in_folder(spark, folder)
    return forecast.forecast_costs(cancelled_lines(tables.items, params), params)


def store_profile_clusters(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Cluster stores into four peer groups by their rejection, packing and lost-order metrics."""
    tables = Sources.in_folder(spark, folder)
    return peers.cluster_stores(
        peers.store_profiles(tables.items, tables.headers, params)
    )


def store_day_anomalies(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compare each store's daily rejections to its baseline and flag anomalies."""
    tables = Sources.in_folder(spark, folder)
    return anomalies.flag_anomalies(
        anomalies.store_days(tables.items, tables.headers, params)
    )


def cancellation_level_shifts(
    spark: SparkSession,
    folder: str,
    params: ReportParams = PINNED_PARAMS,
    num_segments: int = 6,
) -> DataFrame:
    """Return the segments between level shifts in each reason's cancelled order count."""
    tables = Sources.in_folder(spark, folder)
    return shifts.detect_level_shifts(
        cancelled_lines(tables.items, params), params, num_segments
    )


def _get_training_cutoff(spark: SparkSession, params: ReportParams) -> date:
    """Return the training/scoring split: the first of the month six months before ``as_of``."""
    as_of = params.pinned(spark).as_of
    year_offset, month_index = divmod(as_of.month - 1 - 6, 12)
    return date(as_of.year + year_offset, month_index + 1, 1)
