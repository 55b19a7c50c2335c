"""Order-level cancellation analysis: outcomes, top orders by cost, samples and wait times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    grouping,
    lit,
    row_number,
    when,
    xxhash64,
)

from orderlapse.functions.clock import minutes_between
from orderlapse.functions.money import line_cost, safe_divide, total, sum_or_zero
from orderlapse.operators.classify import cancelled_lines, get_line_reasons
from orderlapse.operators.fiscal import FISCAL_PERIOD, FISCAL_WEEK, with_fiscal_columns
from orderlapse.operators.joins import join_null_safe
from orderlapse.operators.percentiles import compute_exact_percentiles
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.reasons import REASONS

PERIOD_REASON_KEYS = (*FISCAL_PERIOD, "return_reason")
MINUTES_PER_DAY = 24 * 60


def compute_order_outcomes(
    items: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Summarize the cancelled value, timestamps and reasons of each order with a cancelled line.

    The aggregation state has a fixed size, including one flag per reason, so an order of any
    size is reduced map-side before the shuffle.
    """
    rejection, not_collected = get_line_reasons(params)
    classified = items.withColumns(
        {"rejection": rejection, "not_collected": not_collected, "value": line_cost()}
    )
    is_cancelled = coalesce("rejection", "not_collected").isNotNull()
    cancelled_at = when(is_cancelled, col("do_cancelled"))
    matched_reasons = (
        when(bool_or(lit(reason).isin(col("rejection"), col("not_collected"))), reason)
        for reason in sorted(REASONS)
    )
    orders = classified.groupBy("external_order_id").agg(
        count("*").alias("line_count"),
        count_if(is_cancelled).alias("hit_lines"),
        sum_or_zero("value").alias("order_value"),
        sum_or_zero(when(is_cancelled, col("value"))).alias("hit_value"),
        when(bool_and(is_cancelled), "full").otherwise("partial").alias("outcome"),
        array_compact(array(*matched_reasons)).alias("reasons"),
        F.min(cancelled_at).alias("first_cancelled"),
        F.max(cancelled_at).alias("last_cancelled"),
    )
    return orders.filter(col("hit_lines") > 0)


def rank_top_orders(
    lines: DataFrame, calendar: DataFrame, places: int = 10
) -> DataFrame:
    """Return each fiscal week's top orders by cancelled cost, with their share of its total.

    The weekly total is ranked in the same window as the orders and always sorts first. The rank
    limit then lets each task emit only its local top rows, so no task holds a whole week.
    """
    order_keys = [*FISCAL_WEEK, "external_order_id"]
    costs = (
        with_fiscal_columns(lines, calendar)
        .groupingSets([order_keys, list(FISCAL_WEEK)], *order_keys)
        .agg(
            grouping("external_order_id").alias("is_total"),
            count("*").alias("line_count"),
            sum_or_zero("cost").alias("cost"),
        )
    )
    rank_window = Window.partitionBy(*FISCAL_WEEK).orderBy(
        desc("is_total"), desc("cost"), "external_order_id"
    )
    top_rows = costs.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places + 1
    )
    return (
        top_rows.withColumn(
            "week_share", safe_divide("cost", first("cost").over(rank_window))
        )
        .filter(col("is_total") == 0)
        .withColumn("cost_rank", col("place") - 1)
        .select(
            *FISCAL_WEEK,
            "cost_rank",
            "external_order_id",
            "line_count",
            "cost",
            "week_share",
        )
    )


def sample_orders_for_audit(
    lines: DataFrame, calendar: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a deterministic uniform sample of ``sample_size`` orders per fiscal period and reason.

    The orders with the smallest seeded hash are selected, so the result is independent of row
    order and partitioning. Each task emits at most ``sample_size`` candidates per stratum.
    """
    stratum_keys = PERIOD_REASON_KEYS
    orders = (
        with_fiscal_columns(lines, calendar)
        .groupBy(*stratum_keys, "external_order_id")
        .agg(total("cost").alias("cost"))
    )
    sample_hash = xxhash64(lit(seed), *stratum_keys, "external_order_id")
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        sample_hash, "external_order_id"
    )
    sampled = orders.withColumn("place", row_number().over(sample_window)).filter(
        col("place") <= sample_size
    )

    # Counting via `cost` keeps the plans for both uses of `orders` identical, so the shuffle is reused.
    order_count = count("cost") + count_if(col("cost").isNull())
    stratum_sizes = orders.groupBy(*stratum_keys).agg(
        order_count.alias("stratum_orders")
    )
    return join_null_safe(sampled.drop("place"), stratum_sizes, stratum_keys)


def compute_wait_percentiles(
    items: DataFrame,
    calendar: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of minutes from order to cancellation, per period and reason."""
    dated_items = items.filter(col("order_date").isNotNull())
    lines = with_fiscal_columns(
        cancelled_lines(dated_items, params, ["order_date", "do_cancelled"]), calendar
    )
    wait_minutes = minutes_between(col("order_date"), col("do_cancelled"))
    named_percentiles = {
        f"p{percentile}_minutes": percentile for percentile in percentiles
    } | {"max_minutes": 100}
    wait_stats = compute_exact_percentiles(
        lines, PERIOD_REASON_KEYS, wait_minutes, named_percentiles, band=MINUTES_PER_DAY
    )
    return wait_stats.withColumnRenamed("row_count", "line_count")
