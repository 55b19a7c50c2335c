"""Estimates from mergeable sketches, which shuffle a few kilobytes per group instead of raw IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from orderlapse.functions.money import safe_divide, total
from orderlapse.operators.activity import (
    CREATED,
    PACKED,
    STORE,
    UPFRONT,
    get_header_activity,
    get_line_activity,
)
from orderlapse.operators.fiscal import FISCAL_WEEK, fiscal_level, with_fiscal_columns
from orderlapse.operators.joins import join_null_safe
from orderlapse.params import DEFAULT_PARAMS, ReportParams

# 2**14 registers: at most 16 KiB per HyperLogLog sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# Salt buckets per reason, used to pre-aggregate frequent-item sketches before the final merge.
MERGE_FAN_IN = 256


def estimate_daily_shares(
    lines: DataFrame, headers: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return the exact amount and approximate order share per day and side (store or upfront)."""
    cancelled = (
        get_line_activity(lines, by_side=True)
        .groupBy("day", col("kind").alias("side"))
        .agg(
            total("cost").alias("amount"),
            hll_sketch_estimate(_order_sketch()).alias("cancelled_orders"),
        )
    )
    side = when(col("kind") == PACKED, STORE).otherwise(UPFRONT).alias("side")
    denominators = (
        get_header_activity(headers, params, [PACKED, CREATED])
        .groupBy("day", side)
        .agg(hll_sketch_estimate(_order_sketch()).alias("base_orders"))
    )
    return (
        cancelled.join(denominators, ["day", "side"], "left")
        .withColumnRenamed("day", "cancelled_date")
        .withColumn("ordershare", safe_divide("cancelled_orders", "base_orders"))
    )


def build_daily_order_sketches(lines: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of cancelled order IDs per date, in the ``orders`` column."""
    return lines.groupBy("cancelled_date").agg(_order_sketch().alias("orders"))


def estimate_orders_by_fiscal_level(
    sketches: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Estimate distinct orders per fiscal week, period, year and overall from daily sketches."""
    fiscal_rollup = with_fiscal_columns(sketches, calendar).rollup(*FISCAL_WEEK)
    return fiscal_rollup.agg(
        fiscal_level().alias("fiscal_level"),
        count("*").alias("day_count"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("cancelled_orders"),
    ).select("fiscal_level", *FISCAL_WEEK, "day_count", "cancelled_orders")


def estimate_cost_quantiles(
    lines: DataFrame,
    calendar: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate line cost percentiles per fiscal year and reason.

    Each result is an observed cost at full decimal precision. The sketch stores doubles, so its
    estimates serve only as pivots: a second pass finds the costs that round to each pivot and
    selects the one whose rank best matches the percentile.
    """
    group_keys = ["year", "return_reason"]
    cost = col("cost")
    priced_lines = with_fiscal_columns(lines.filter(cost.isNotNull()), calendar)
    cost_double = cost.cast("double")
    fractions = [pct / 100 for pct in percentiles]
    estimates = priced_lines.groupBy(*group_keys).agg(
        count("*").alias("line_count"),
        percentile_approx(cost_double, fractions, QUANTILE_ACCURACY).alias("pivots"),
    )
    exploded_pivots = explode(map_from_arrays(lit(list(percentiles)), "pivots"))
    # Small enough to broadcast: one row per fiscal year, reason and percentile.
    pivots = broadcast(
        estimates.select(
            *group_keys, "line_count", exploded_pivots.alias("pct", "pivot")
        )
    )

    quantile_keys = [*group_keys, "pct", "line_count"]
    cost_counts = (
        join_null_safe(priced_lines, pivots, group_keys)
        .filter(cost_double <= col("pivot"))
        .groupBy(*quantile_keys, when(cost_double == col("pivot"), cost).alias("cost"))
        .count()
    )
    rank = F.sum("count").over(
        Window.partitionBy(*quantile_keys).orderBy(cost.asc_nulls_first())
    )
    candidate_cost = when(rank * 100 >= col("line_count") * col("pct"), cost)
    grouped = cost_counts.withColumn("reached", candidate_cost).groupBy(*quantile_keys)
    return grouped.agg(coalesce(F.min("reached"), F.max(cost)).alias("cost"))


def find_frequent_orders(lines: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find order IDs that account for at least ``1 / inverse_support`` of a reason's lines.

    Every such ID is returned, and none below half that support. The sketch tracks enough IDs to
    keep its error under a quarter of the support, and the filter threshold is three quarters of it.
    """
    max_items_tracked = lit(12 * inverse_support)
    sketch = call_function(
        "approx_top_k_accumulate", col("external_order_id"), max_items_tracked
    )
    partial_sketches = (
        lines.withColumn("salt", spark_partition_id() % MERGE_FAN_IN)
        .groupBy("return_reason", "salt")
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
    )
    merged_sketches = partial_sketches.groupBy("return_reason").agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("lines").alias("reason_lines"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    return merged_sketches.select(
        "return_reason",
        inline(top_k).alias("external_order_id", "line_count"),
        "reason_lines",
    ).filter(col("line_count") * (4 * inverse_support) >= col("reason_lines") * 3)


def _order_sketch() -> Column:
    # Hash the IDs first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("external_order_id"), SKETCH_BITS)
