"""Store-level cancellation metrics and shipment reroutes between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlapse.operators import reroutes, stores, trailing
from orderlapse.operators.classify import cancelled_lines
from orderlapse.params import ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.sources.tables import Sources


def store_trailing_variance(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute the main report's trailing means and variances per store."""
    tables = Sources.in_folder(spark, folder)
    return trailing.compute_store_variance(
        cancelled_lines(tables.items, params), params
    )


def store_not_collected_ranking(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Rank stores by the cost of uncollected orders within each fiscal period."""
    tables = Sources.in_folder(spark, folder)
    return stores.rank_stores_by_uncollected_cost(
        tables.items, tables.headers, tables.calendar, params
    )


def robust_cost_baseline(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute a daily cost baseline per store and reason, robust to incidents and price errors."""
    tables = Sources.in_folder(spark, folder)
    return stores.compute_robust_baseline(cancelled_lines(tables.items, params))


def smoothed_cost_baseline(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute an exponentially weighted cost baseline per store and reason."""
    tables = Sources.in_folder(spark, folder)
    return stores.compute_smoothed_baseline(
        cancelled_lines(tables.items, params), params.short_span
    )


def store_reroute_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count rerouted shipments by source and destination store."""
    tables = Sources.in_folder(spark, folder)
    return reroutes.count_reroute_flows(tables.headers)


def shipment_reroute_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each shipment back to its order's root shipment and count the reroute hops."""
    tables = Sources.in_folder(spark, folder)
    return reroutes.trace_reroute_chains(tables.headers)


def rejection_cost_by_origin_store(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Attribute the cost of store rejections to each shipment's origin store."""
    tables = Sources.in_folder(spark, folder)
    chains = reroutes.trace_reroute_chains(tables.headers)
    return reroutes.compute_cost_by_origin_store(
        cancelled_lines(tables.items, params), chains
    )


def rejection_rate_by_hops(
    spark: SparkSession, folder: str, params: ReportParams = PINNED_PARAMS
) -> DataFrame:
    """Compute the order line rejection rate by the shipment's number of reroute hops."""
    tables = Sources.in_folder(spark, folder)
    chains = reroutes.trace_reroute_chains(tables.headers)
    return reroutes.compute_rejections_by_hops(tables.items, chains, params)
