"""Daily aggregations that reduce the large tables to a size bounded by the date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    lit,
    nullifzero,
    sequence,
    stack,
    when,
)

from orderlapse.functions.bounds import history_start_date, history_end_date
from orderlapse.functions.money import coalesce_zero, total
from orderlapse.operators.activity import (
    CREATED,
    PACKED,
    count_distinct_orders,
    get_header_activity,
    is_upfront,
)
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.reasons import REASONS, SHORT_NAMES

DATE_REASON_KEYS = ["cancelled_date", "return_reason"]


def daily_cost_by_reason(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum cancelled cost by day, reason and any additional ``by`` columns."""
    return lines.groupBy(*by, *DATE_REASON_KEYS).agg(total("cost").alias("cost"))


def compute_daily_amount_split(lines: DataFrame) -> DataFrame:
    """Split daily cost into store and upfront amounts; an amount is null if it has no costs."""
    return lines.groupBy("cancelled_date").agg(
        total(when(~is_upfront(), col("cost"))).alias("store_cancellation_amount"),
        total(when(is_upfront(), col("cost"))).alias("upfront_cancellation_amout"),
    )


def compute_daily_volumes(
    headers: DataFrame, params: ReportParams, milestones: Sequence[str]
) -> DataFrame:
    """Count the distinct orders that reached each milestone per ``day``."""
    return count_distinct_orders(
        get_header_activity(headers, params, milestones), ["day"], milestones
    )


def daily_packed_orders(
    headers: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Count distinct orders packed per day."""
    return compute_daily_volumes(headers, params, [PACKED]).withColumnRenamed(
        "day", "packing_date"
    )


def daily_created_orders(
    headers: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Count distinct orders by shipment creation date."""
    return compute_daily_volumes(headers, params, [CREATED]).withColumnRenamed(
        "day", "created_date"
    )


def aggregate_daily_cancellations(
    lines: DataFrame, with_reasons: bool = False
) -> DataFrame:
    """Aggregate distinct order counts and cost per day in a single pass.

    Returns ``<category>_orders`` and ``<category>_amount`` columns for ``cancelled`` (all lines),
    ``store`` and ``upfront``, plus each reason's short name if ``with_reasons`` is set. Column
    pruning removes unused categories from the query plan.
    """
    conditions = {
        "cancelled": lit(True),
        "store": ~is_upfront(),
        "upfront": is_upfront(),
    }
    if with_reasons:
        conditions |= {
            name: col("return_reason") == reason for reason, name in SHORT_NAMES.items()
        }
    per_order = lines.groupBy("cancelled_date", "external_order_id").agg(
        *(
            bool_or(condition).alias(f"in_{category}")
            for category, condition in conditions.items()
        ),
        *(
            F.sum(when(condition, col("cost"))).alias(category)
            for category, condition in conditions.items()
        ),
    )
    return per_order.groupBy("cancelled_date").agg(
        *(
            count_if(f"in_{category}").alias(f"{category}_orders")
            for category in conditions
        ),
        *(total(category).alias(f"{category}_amount") for category in conditions),
    )


def extract_costs_by_reason(cancellations: DataFrame) -> DataFrame:
    """Unpivot daily cancellations built with ``with_reasons`` into ``daily_cost_by_reason`` rows."""
    column_groups = [
        (col(f"{name}_orders"), lit(reason), col(f"{name}_amount"))
        for reason, name in SHORT_NAMES.items()
    ]
    stacked = stack(
        lit(len(column_groups)),
        *(column for group in column_groups for column in group),
    )
    return (
        cancellations.select(
            "cancelled_date", stacked.alias("orders", "return_reason", "cost")
        )
        .filter(col("orders") > 0)
        .drop("orders")
    )


def join_daily_volumes(
    cancellations: DataFrame,
    headers: DataFrame,
    params: ReportParams,
    milestones: Sequence[str],
) -> DataFrame:
    """Left join daily cancellations to same-day ``<milestone>_orders``, null if there are none."""
    volumes = compute_daily_volumes(headers, params, milestones).select(
        col("day").alias("cancelled_date"),
        *(nullifzero(f"{kind}_orders").alias(f"{kind}_orders") for kind in milestones),
    )
    return cancellations.join(volumes, "cancelled_date", "left")


def compute_daily_order_totals(
    lines: DataFrame, headers: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return cancelled orders, packed orders and cancelled amount for each day with a cancellation."""
    return join_daily_volumes(
        aggregate_daily_cancellations(lines), headers, params, [PACKED]
    ).select(
        "cancelled_date",
        "cancelled_orders",
        col("packed_orders").alias("total_orders"),
        col("cancelled_amount").alias("cancellation_amout"),
    )


def build_date_spine(
    spark: SparkSession, params: ReportParams, date_col: str = "day"
) -> DataFrame:
    """Generate one row per date in the reporting window."""
    dates = sequence(history_start_date(params), history_end_date(params))
    return (
        spark.range(1, numPartitions=1)
        .filter(history_start_date(params) <= history_end_date(params))
        .select(explode(dates).alias(date_col))
    )


def fill_missing_dates(
    daily: DataFrame, value_col: str, params: ReportParams
) -> DataFrame:
    """Return ``value_col`` for every reporting date and reason, filling missing values with 0."""
    spine = build_date_spine(daily.sparkSession, params, "cancelled_date").withColumn(
        "return_reason", explode(lit(list(REASONS)))
    )
    joined = spine.join(daily, DATE_REASON_KEYS, "left")
    return joined.select(*DATE_REASON_KEYS, coalesce_zero(value_col).alias(value_col))
