"""Order share metrics that avoid the daily reports' limitations, plus the packing backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    stack,
    to_date,
    when,
)

from orderlapse.functions.bounds import (
    history_start_date,
    is_in_reporting_window,
    history_end_date,
)
from orderlapse.functions.money import coalesce_zero, safe_divide
from orderlapse.operators.activity import (
    CANCELLED,
    CREATED,
    PACKED,
    union_cancelled_and_packed,
    count_distinct_orders,
    is_upfront,
)
from orderlapse.operators.daily import (
    aggregate_daily_cancellations,
    join_daily_volumes,
    build_date_spine,
)
from orderlapse.operators.fiscal import FISCAL_WEEK, with_fiscal_columns
from orderlapse.operators.reports import store_share, upfront_share
from orderlapse.params import DEFAULT_PARAMS, ReportParams


def compute_shares_for_all_days(
    lines: DataFrame, headers: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute store and upfront metrics for every day with either, filling missing ones with 0."""
    daily_shares = join_daily_volumes(
        aggregate_daily_cancellations(lines), headers, params, [PACKED, CREATED]
    ).select(
        "cancelled_date",
        coalesce_zero("store_amount").alias("store_amount"),
        when(col("store_orders") > 0, store_share())
        .otherwise(0)
        .alias("store_ordershare"),
        coalesce_zero("upfront_amount").alias("upfront_amount"),
        when(col("upfront_orders") > 0, upfront_share())
        .otherwise(0)
        .alias("upfront_ordershare"),
    )
    return daily_shares.withColumns(
        {
            "total_amount": col("store_amount") + col("upfront_amount"),
            "total_ordershare": col("store_ordershare") + col("upfront_ordershare"),
        }
    )


def compute_weekly_distinct_share(
    lines: DataFrame,
    headers: DataFrame,
    calendar: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Compute the ratio of distinct cancelled orders to distinct packed orders per fiscal week."""
    activity = with_fiscal_columns(
        union_cancelled_and_packed(lines, headers, params), calendar, "day"
    )
    weekly_counts = count_distinct_orders(activity, FISCAL_WEEK, [CANCELLED, PACKED])
    return weekly_counts.withColumn(
        "ordershare", safe_divide("cancelled_orders", "packed_orders")
    )


def compute_rolling_distinct_share(
    lines: DataFrame, headers: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the cancelled-to-packed order ratio over short and long windows ending on each date.

    An order adds +1 on each day it is active, and -1 one window length later or on its next
    active day, whichever comes first. A running sum of these daily deltas gives exact distinct
    counts without exploding each order into every window that contains it.
    """
    spans = sorted({params.short_span, params.long_span})
    exploded_spans = explode(lit(spans))
    active_days = union_cancelled_and_packed(lines, headers, params).distinct()
    next_active_day = lead("day").over(
        Window.partitionBy("external_order_id", "kind").orderBy("day")
    )
    interval_counts = (
        active_days.withColumn(
            "gap", least(datediff(next_active_day, "day"), lit(max(spans)))
        )
        .groupBy("kind", "day", "gap")
        .count()
        .withColumn("span_days", exploded_spans)
    )
    expiry_day = date_add("day", least("gap", "span_days"))
    events = interval_counts.select(
        "span_days",
        "kind",
        stack(lit(2), "day", "count", expiry_day, -col("count")).alias("day", "change"),
    )
    deltas = {
        f"{kind}_orders": when(col("kind") == kind, col("change"))
        for kind in (CANCELLED, PACKED)
    }
    date_spine = build_date_spine(lines.sparkSession, params).withColumn(
        "span_days", exploded_spans
    )
    daily_deltas = _sum_per_day(events, date_spine, deltas)
    return _compute_running_totals(
        daily_deltas, list(deltas), params, by=["span_days"]
    ).select(
        col("day").alias("end_date"),
        "span_days",
        *deltas,
        safe_divide("cancelled_orders", "packed_orders").alias("ordershare"),
    )


def compute_cohort_rates(
    lines: DataFrame, headers: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the share of orders with a cancellation at any time, by first creation date."""
    combined = headers.select("external_order_id", "do_created").unionByName(
        lines.select("external_order_id", is_upfront().alias("upfront")),
        allowMissingColumns=True,
    )
    orders = combined.groupBy("external_order_id").agg(
        F.min("do_created").alias("created_at"),
        bool_or("upfront").alias("upfront"),
        bool_or(~col("upfront")).alias("store_side"),
    )
    cohorts = orders.filter(is_in_reporting_window(col("created_at"), params)).groupBy(
        to_date("created_at").alias("created_date")
    )
    return cohorts.agg(
        F.count("*").alias("created_orders"),
        count_if(col("upfront") | col("store_side")).alias("cancelled_orders"),
        count_if("upfront").alias("upfront_orders"),
        count_if("store_side").alias("store_side_orders"),
    ).withColumn("cancellation_rate", safe_divide("cancelled_orders", "created_orders"))


def compute_packing_backlog(
    headers: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Count new orders, first-packed orders and the end-of-day packing backlog per date."""
    orders = headers.groupBy("external_order_id").agg(
        to_date(F.min("do_created")).alias(CREATED),
        to_date(F.min("do_packing")).alias(PACKED),
    )
    created = col(CREATED)
    packed = col(PACKED)
    count = col("count")
    events = (
        orders.filter(created.isNotNull())
        .groupBy(created, packed)
        .count()
        .withColumns({"never_packed": packed.isNull(), "waits": packed > created})
        .unpivot(["count", "never_packed", "waits"], [CREATED, PACKED], "kind", "day")
    )
    is_creation = col("kind") == CREATED
    deltas = {
        "new_orders": when(is_creation, count),
        "never_packed_orders": when(is_creation & col("never_packed"), count),
        "first_packed_orders": when(~is_creation, count),
        "waiting_orders": when(
            col("waits"), when(is_creation, count).otherwise(-count)
        ),
    }
    daily_deltas = _sum_per_day(
        events, build_date_spine(headers.sparkSession, params), deltas
    )
    return _compute_running_totals(
        daily_deltas, ["waiting_orders"], params
    ).withColumnRenamed("day", "calendar_date")


def _sum_per_day(
    events: DataFrame, date_spine: DataFrame, deltas: dict[str, Column]
) -> DataFrame:
    """Sum ``deltas`` by the columns of ``date_spine``, using 0 for spine rows with no events."""
    grouped = events.unionByName(date_spine, allowMissingColumns=True).groupBy(
        *date_spine.columns
    )
    return grouped.agg(
        *(coalesce_zero(F.sum(delta)).alias(name) for name, delta in deltas.items())
    )


def _compute_running_totals(
    daily_deltas: DataFrame,
    columns: Sequence[str],
    params: ReportParams,
    by: Sequence[str] = (),
) -> DataFrame:
    """Convert daily deltas to running totals, then filter to the reporting date range."""
    window = Window.partitionBy(*by).orderBy("day")
    totals = daily_deltas.withColumns(
        {name: F.sum(name).over(window) for name in columns}
    )
    return totals.filter(
        col("day").between(history_start_date(params), history_end_date(params))
    )
