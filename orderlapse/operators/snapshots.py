"""Point-in-time snapshots of the weekly report, computed in a single pass over the tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, grouping, lit, when

from orderlapse.functions.bounds import (
    is_before_cutoff,
    earliest_as_of_date,
    as_of_date,
)
from orderlapse.operators.activity import PACKED, get_header_activity
from orderlapse.operators.classify import classify_lines_with_reported_from
from orderlapse.operators.reports import build_weekly_report
from orderlapse.params import DEFAULT_PARAMS, ReportParams


def weekly_snapshots(
    items: DataFrame,
    headers: DataFrame,
    calendar: DataFrame,
    as_of_dates: Collection[date],
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Return the weekly report rows for each ``as_of`` date.

    Each amount and each (order, day) pair is recorded as a delta on the first as-of date that
    includes it. A snapshot sums these few pre-aggregated deltas, so extra dates add little cost.
    """
    latest_params = params.on(max(as_of_dates))
    lines = classify_lines_with_reported_from(
        items.filter(is_before_cutoff(col("do_cancelled"), latest_params)), params
    )
    date_col = "cancelled_date"
    order_col = "external_order_id"
    is_order_level = grouping(order_col) == 0
    cancelled = lines.groupingSets(
        [[date_col, order_col], [date_col, "reported_from"]],
        date_col,
        order_col,
        "reported_from",
    ).agg(
        F.min("reported_from").alias("booked_on"),
        when(is_order_level, 1).alias("cancelled_orders"),
        when(~is_order_level, F.sum("cost")).alias("cancelled_amount"),
    )
    packed = (
        get_header_activity(headers, latest_params, [PACKED])
        .groupBy(col("day").alias(date_col), order_col)
        .agg(
            earliest_as_of_date(F.min("time")).alias("booked_on"),
            lit(1).alias("packed_orders"),
        )
    )
    measures = ("cancelled_orders", "cancelled_amount", "packed_orders")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    deltas = (
        cancelled.unionByName(packed, allowMissingColumns=True)
        .groupBy(date_col, "booked_on")
        .agg(*sum_exprs)
    )
    snapshot_dates = array(
        *(as_of_date(params.on(as_of)) for as_of in sorted(set(as_of_dates)))
    )
    daily_totals = (
        deltas.withColumn("as_of", explode(snapshot_dates))
        .filter(col("booked_on") <= col("as_of"))
        .groupBy("as_of", date_col)
        .agg(*sum_exprs)
        .filter(col("cancelled_orders") > 0)
    )
    return build_weekly_report(daily_totals, calendar, by=["as_of"])
