"""Store rankings and per-store cost baselines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import col, count_distinct, desc, rank

from orderlapse.functions.money import (
    MONEY_TYPE,
    safe_divide,
    sum_or_zero,
    relative_variance,
)
from orderlapse.functions.series import sigma_clip, lagged_ewma
from orderlapse.operators.activity import (
    PACKED,
    count_distinct_orders,
    get_header_activity,
)
from orderlapse.operators.classify import not_collected_lines
from orderlapse.operators.daily import daily_cost_by_reason
from orderlapse.operators.fiscal import FISCAL_PERIOD, with_fiscal_columns
from orderlapse.operators.joins import join_null_safe
from orderlapse.params import DEFAULT_PARAMS, ReportParams


def rank_stores_by_uncollected_cost(
    items: DataFrame,
    headers: DataFrame,
    calendar: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Rank stores by uncollected cost per fiscal period, with their uncollected-to-packed ratio."""
    keys = (*FISCAL_PERIOD, "str_id")
    uncollected = (
        with_fiscal_columns(not_collected_lines(items, params), calendar)
        .groupBy(*keys)
        .agg(
            sum_or_zero("cost").alias("cost"),
            count_distinct("external_order_id").alias("not_collected_orders"),
        )
    )
    packing_events = get_header_activity(headers, params, [PACKED], keep=["str_id"])
    packed = count_distinct_orders(
        with_fiscal_columns(packing_events, calendar, "day"), keys, [PACKED]
    )
    store_totals = join_null_safe(uncollected, packed, keys, "left").fillna(
        {"packed_orders": 0}
    )
    rank_window = Window.partitionBy(*FISCAL_PERIOD).orderBy(desc("cost"))
    return store_totals.withColumns(
        {
            "ordershare": safe_divide("not_collected_orders", "packed_orders"),
            "cost_rank": rank().over(rank_window),
        }
    )


def compute_robust_baseline(lines: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute the mean daily cost per store and reason after sigma-clipping outlier days."""

    def compute_clipped_stats(key, pdf):
        clipped = sigma_clip([int(cost.scaleb(2)) for cost in pdf["cost"]], num_stddevs)
        spread = None if clipped.spread is None else clipped.spread / 100
        row = (*key, len(pdf), clipped.kept, clipped.mean / 100, spread, clipped.passes)
        return pd.DataFrame([row])

    return _group_daily_costs(lines).applyInPandas(
        compute_clipped_stats,
        "str_id string, return_reason string, day_count bigint, kept_days bigint, "
        "baseline_cost double, spread double, rounds int",
    )


def compute_smoothed_baseline(lines: DataFrame, span: int = 28) -> DataFrame:
    """Compare daily cost per store and reason to the exponentially weighted mean of prior rows."""

    def add_smoothed_cost(pdf):
        pdf = pdf.sort_values("cancelled_date")
        return pdf.assign(
            smoothed_cost=lagged_ewma(list(map(float, pdf["cost"])), span)
        )

    smoothed = _group_daily_costs(lines).applyInPandas(
        add_smoothed_cost,
        f"str_id string, return_reason string, cancelled_date date, cost {MONEY_TYPE}, "
        "smoothed_cost double",
    )
    return smoothed.withColumn("var", relative_variance("cost", "smoothed_cost"))


def _group_daily_costs(lines: DataFrame) -> GroupedData:
    """Group daily costs by store and reason; group size is bounded at one row per day."""
    daily_costs = daily_cost_by_reason(lines, by=["str_id"]).where(
        col("cost").isNotNull()
    )
    return daily_costs.groupBy("str_id", "return_reason")
