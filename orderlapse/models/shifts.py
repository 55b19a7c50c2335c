"""Detect sustained level shifts, as opposed to short spikes, in cancelled orders per reason."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from orderlapse.functions.series import find_optimal_segments
from orderlapse.operators.daily import DATE_REASON_KEYS, fill_missing_dates
from orderlapse.params import DEFAULT_PARAMS, ReportParams


def detect_level_shifts(
    lines: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    segments: int = 6,
    min_segment_days: int = 28,
) -> DataFrame:
    """Split each reason's daily order counts into optimal ``segments`` of at least ``min_segment_days``.

    Spark aggregates the counts first, so each pandas group is a series with one value per day.
    """
    daily_counts = lines.groupBy(*DATE_REASON_KEYS).agg(
        count_distinct("external_order_id").alias("orders")
    )

    def segment_series(key, pdf):
        pdf = pdf.sort_values("cancelled_date")
        dates = pdf["cancelled_date"].tolist()
        orders = pdf["orders"].to_numpy()
        return pd.DataFrame(
            (
                *key,
                segment_number,
                dates[start],
                dates[end - 1],
                orders[start:end].mean(),
            )
            for segment_number, (start, end) in enumerate(
                find_optimal_segments(orders, segments, min_segment_days), 1
            )
        )

    counts_by_reason = fill_missing_dates(daily_counts, "orders", params).groupBy(
        "return_reason"
    )
    return counts_by_reason.applyInPandas(
        segment_series,
        "return_reason string, segment_number int, first_date date, last_date date, "
        "mean_orders double",
    )
