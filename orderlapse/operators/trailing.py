"""Trailing means and spike detection for daily cost.

All windows here run over daily totals, so each window partition has at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit

from orderlapse.functions.money import (
    coalesce_zero,
    safe_divide,
    total,
    relative_variance,
)
from orderlapse.operators.daily import daily_cost_by_reason, fill_missing_dates
from orderlapse.params import DEFAULT_PARAMS, ReportParams

TRAILING_COLUMNS = ("moving_cost", "var", "moving_cost_4_weeks", "var_4_weeks")


def with_trailing_variance(
    costs: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    series_keys: Sequence[str] = ("return_reason",),
) -> DataFrame:
    """Add long and short trailing means per series, and the relative variance from each.

    The windows count preceding rows rather than days, so a series with gaps looks further back.
    """
    window = Window.partitionBy(*series_keys).orderBy("cancelled_date")
    trailing_means = _with_running_totals(costs, window).withColumns(
        {
            "moving_cost": safe_divide(
                *_trailing_sum_and_count(window, params.long_span)
            ),
            "moving_cost_4_weeks": safe_divide(
                *_trailing_sum_and_count(window, params.short_span)
            ),
        }
    )
    return trailing_means.withColumns(
        {
            "var": relative_variance("cost", "moving_cost"),
            "var_4_weeks": relative_variance("cost", "moving_cost_4_weeks"),
        }
    ).select(*costs.columns, *TRAILING_COLUMNS)


def compute_calendar_day_variance(
    lines: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute trailing means over calendar days, treating days without cancellations as 0."""
    return with_trailing_variance(
        fill_missing_dates(daily_cost_by_reason(lines), "cost", params), params
    )


def compute_store_variance(
    lines: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute trailing means and relative variances per store and reason."""
    series_keys = ("str_id", "return_reason")
    costs = daily_cost_by_reason(lines, by=["str_id"]).select(
        *series_keys, "cancelled_date", "cost"
    )
    return with_trailing_variance(costs, params, series_keys)


def find_spike_episodes(
    costs: DataFrame, params: ReportParams = DEFAULT_PARAMS, factor: float = 1.5
) -> DataFrame:
    """Find consecutive rows per reason with cost above ``factor`` times the long trailing mean."""
    window = Window.partitionBy("return_reason").orderBy("cancelled_date")
    trailing_sum, trailing_count = _trailing_sum_and_count(window, params.long_span)
    trailing_totals = _with_running_totals(costs, window).withColumns(
        {"spent": trailing_sum, "days": trailing_count}
    )

    # Cross-multiply in decimal arithmetic so a cost exactly at the threshold is never a spike.
    numerator, denominator = Fraction(factor).limit_denominator().as_integer_ratio()
    exceeds_threshold = (
        col("cost") * col("days") * denominator > col("spent") * numerator
    )
    is_spike = coalesce((col("spent") > 0) & exceeds_threshold, lit(False))

    episode_id = count_if(~is_spike).over(window)
    return (
        trailing_totals.withColumn("episode", episode_id)
        .filter(is_spike)
        .groupBy("return_reason", "episode")
        .agg(
            F.min("cancelled_date").alias("first_date"),
            F.max("cancelled_date").alias("last_date"),
            count("*").alias("spike_days"),
            total("cost").alias("cost"),
            F.max(relative_variance("cost", safe_divide("spent", "days"))).alias(
                "peak_var"
            ),
        )
        .drop("episode")
    )


def _with_running_totals(costs: DataFrame, window: WindowSpec) -> DataFrame:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return costs.withColumns(
        {
            "cost_before": F.sum("cost").over(preceding),
            "days_before": count("cost").over(preceding),
        }
    )


def _trailing_sum_and_count(window: WindowSpec, num_rows: int) -> list[Column]:
    """Return the sum and count of non-null costs in the preceding ``num_rows`` rows.

    A sliding frame would be re-aggregated for every row. Subtracting two running totals is O(1)
    per row, and is exact because the totals are decimals.
    """
    return [
        col(total_col) - coalesce_zero(lag(total_col, num_rows).over(window))
        for total_col in ("cost_before", "days_before")
    ]
