"""Forecast daily cancelled cost per reason as a recent level times weekly and yearly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    median,
    percentile,
    weekday,
    weekofyear,
    when,
)

from orderlapse.functions.bounds import history_end_date
from orderlapse.functions.money import coalesce_zero, safe_divide
from orderlapse.operators.daily import daily_cost_by_reason, fill_missing_dates
from orderlapse.params import DEFAULT_PARAMS, ReportParams

# Daily cost is capped at this quantile per reason; higher values are incidents or data entry errors.
INCIDENT_QUANTILE = 0.98
# Each week of the year has few observations, so smooth it with a prior of this many average days.
SEASON_PRIOR_DAYS = 70
LEVEL_WINDOW_DAYS = 56


def forecast_costs(
    lines: DataFrame, params: ReportParams = DEFAULT_PARAMS, horizon: int = 28
) -> DataFrame:
    """Forecast the last ``horizon`` days before ``as_of`` from the preceding history.

    The output also includes the actual cost and a short trailing mean as a baseline. To forecast
    future dates, set ``as_of`` that many days ahead.

    The model uses one row per day and reason, so its size is independent of the number of lines.
    """
    daily = fill_missing_dates(daily_cost_by_reason(lines), "cost", params).withColumns(
        {
            "age": datediff(history_end_date(params), "cancelled_date") - horizon,
            "weekday": weekday("cancelled_date"),
            "season": least(weekofyear("cancelled_date"), lit(52)),
        }
    )
    is_training = col("age") >= 0
    reason_window = Window.partitionBy("return_reason")

    # Mask costs within the forecast horizon to prevent data leakage.
    training_cost = when(is_training, greatest(col("cost").cast("double"), lit(0.0)))
    cost_cap = percentile(training_cost, INCIDENT_QUANTILE).over(reason_window)
    daily = daily.withColumn("usual", when(is_training, least(training_cost, cost_cap)))

    daily = daily.withColumn(
        "relative", safe_divide("usual", avg("usual").over(reason_window))
    )
    daily = daily.withColumn("shape", _weekday_factor() * _season_factor())

    level_window = reason_window.orderBy("cancelled_date").rowsBetween(
        1 - LEVEL_WINDOW_DAYS, 0
    )
    daily = daily.withColumn(
        "level",
        safe_divide(
            F.sum("usual").over(level_window), F.sum("shape").over(level_window)
        ),
    )

    # Daily cost is skewed, and the median, not the mean, minimizes absolute error.
    median_ratio = median(safe_divide("usual", col("level") * col("shape"))).over(
        reason_window
    )
    last_level = F.max(when(col("age") == 0, col("level"))).over(reason_window)
    trailing_sum = F.sum(
        when(col("age").between(0, params.short_span - 1), col("cost"))
    )
    predictions = daily.withColumns(
        {
            "baseline_cost": safe_divide(
                coalesce_zero(trailing_sum.over(reason_window)), lit(params.short_span)
            ),
            "forecast_cost": coalesce_zero(last_level * col("shape") * median_ratio),
        }
    )
    return predictions.filter(~is_training).select(
        col("cancelled_date").alias("forecast_date"),
        "return_reason",
        col("cost").alias("actual_cost"),
        "baseline_cost",
        "forecast_cost",
    )


def _weekday_factor() -> Column:
    """Average the per-reason weekday factor with the more stable factor across all reasons."""
    reason_factor = avg("relative").over(Window.partitionBy("weekday", "return_reason"))
    return (avg("relative").over(Window.partitionBy("weekday")) + reason_factor) / 2


def _season_factor() -> Column:
    season_window = Window.partitionBy("season")
    observed_sum = coalesce_zero(F.sum("relative").over(season_window))
    return (observed_sum + SEASON_PRIOR_DAYS) / (
        count("relative").over(season_window) + SEASON_PRIOR_DAYS
    )
