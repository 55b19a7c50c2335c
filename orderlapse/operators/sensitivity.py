"""Sensitivity of the reports to thresholds, late-arriving data, duplicates and rule coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    btrim,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    explode,
    floor,
    greatest,
    grouping,
    inline_outer,
    lit,
    lower,
    ltrim,
    nullif,
    to_date,
    when,
)

from orderlapse.functions.bounds import is_before_cutoff, is_in_reporting_window
from orderlapse.functions.fingerprint import fingerprint_columns
from orderlapse.functions.money import (
    line_cost,
    line_aggregates,
    coalesce_zero,
    sum_or_zero,
)
from orderlapse.operators.classify import (
    CANCELLED_REMARK,
    CANCELLED_STATUS,
    cancelled_date,
    cancelled_lines,
    is_rejected,
    get_line_reasons,
    matches_any_rule,
    minutes_to_create,
    get_parent_shipment_id,
    count_matching_rules,
)
from orderlapse.operators.daily import DATE_REASON_KEYS
from orderlapse.params import MINUTE_MODES, DEFAULT_PARAMS, ReportParams

# Space, tab, line breaks and the no-break space.
WHITESPACE_CHARS = " \t\r\n\u00a0"


def find_late_restatements(
    items: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Find daily costs that late-arriving rows changed after the next day's report."""
    days_late = datediff(to_date("loaded_at"), "cancelled_date")
    is_late = days_late > 1
    grouped = cancelled_lines(items, params, keep=["loaded_at"]).groupBy(
        *DATE_REASON_KEYS
    )
    return grouped.agg(
        count_if(is_late).alias("late_lines"),
        sum_or_zero(when(~is_late, col("cost"))).alias("on_time_cost"),
        sum_or_zero(when(is_late, col("cost"))).alias("late_cost"),
        F.max(days_late).alias("max_days_late"),
    ).filter(col("late_lines") > 0)


def compute_deduplicated_cost(
    items: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute daily cost as reported, after deduplicating reloads, and with one reason per line.

    A row is current if it belongs to its line's latest load; identical current rows count once.
    """
    latest_loads = (
        items.groupBy("line_id")
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            count("do_cancelled").alias("cancellations"),
        )
        .filter(col("cancellations") > 0)
        .withColumn("is_current", lit(True))
    )
    distinct_rows = (
        items.filter(matches_any_rule(params))
        .groupBy(
            "line_id",
            "loaded_at",
            cancelled_date(),
            line_cost().alias("cost"),
            count_matching_rules(params).alias("times"),
            *fingerprint_columns(items.columns),
        )
        .agg(count("*").alias("copies"))
        .join(latest_loads, ["line_id", "loaded_at"], "left")
    )
    is_current = col("is_current")
    cost = col("cost")
    match_count = col("times")
    return distinct_rows.groupBy("cancelled_date").agg(
        sum_or_zero(cost * (match_count * col("copies"))).alias("reported_cost"),
        sum_or_zero(when(is_current, cost * match_count)).alias("current_cost"),
        sum_or_zero(when(is_current, cost)).alias("once_cost"),
        count_if(is_current).alias("once_lines"),
        count_if(is_current & (match_count == 2)).alias("overlap_lines"),
    )


def find_unclassified_cancellations(
    items: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Aggregate lines cancelled in the reporting window that match no rule, per day and cause."""
    cause = (
        when(col("str_id").isin(*params.rejection_stores), "created_out_of_bounds")
        .when(col("quantity_ready_to_collect") > 0, "status_mismatch")
        .otherwise("not_ready")
    )
    unclassified = items.filter(
        is_in_reporting_window(col("do_cancelled"), params)
        & (count_matching_rules(params) == 0)
    )
    return unclassified.groupBy(cancelled_date(), cause.alias("cause")).agg(
        *line_aggregates(line_cost())
    )


def compute_normalization_impact(
    items: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Aggregate lines that text normalization would reclassify, by old and new reason.

    The rules match text exactly, apart from trimming spaces on statuses and remarks. Normalization
    also trims tabs and no-break spaces, ignores case, and strips padding and leading zeros from
    store and parent ids. A null reason means that the rule does not match the line.
    """

    def trim_whitespace(col_name: str) -> Column:
        return btrim(col(col_name), lit(WHITESPACE_CHARS))

    def canonicalize(col_name: str, canonical: str) -> Column:
        return when(lower(trim_whitespace(col_name)) == canonical.lower(), canonical)

    normalized_cols = {
        "str_id": ltrim(trim_whitespace("str_id"), lit("0")),
        "parent_shipment_id": nullif(
            ltrim(trim_whitespace("parent_shipment_id"), lit("0")), lit("")
        ),
        "ship_status": canonicalize("ship_status", CANCELLED_STATUS),
        "modification_description": canonicalize(
            "modification_description", CANCELLED_REMARK
        ),
    }
    reasons = array(*get_line_reasons(params))
    reason_cols = ("reported_reason", "tidy_reason")
    classified = (
        items.filter(is_before_cutoff(col("do_cancelled"), params))
        .withColumn("reported_reason", reasons)
        .withColumns(normalized_cols)
        .withColumn("tidy_reason", reasons)
        .select(
            "external_order_id",
            line_cost().alias("cost"),
            inline_outer(arrays_zip(*reason_cols)),
        )
    )
    reclassified = classified.filter(~equal_null(*map(col, reason_cols)))
    return reclassified.groupBy(*reason_cols).agg(*line_aggregates())


def sweep_upfront_threshold(
    items: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    step_minutes: int = 5,
    num_steps: int = 24,
) -> DataFrame:
    """Compute the upfront/store split of home delivery rejections across a range of thresholds.

    Evaluates ``num_steps`` thresholds, ``step_minutes`` apart. A line that is upfront at one
    threshold is upfront at all higher ones, so each line and each order is counted once, at the
    lowest threshold that makes it upfront. A cumulative sum gives the rest without replicating
    rows per threshold.
    """
    sentinel_threshold = step_minutes * (num_steps + 1)

    def get_min_threshold(mode: str) -> Column:
        threshold = (floor(minutes_to_create(mode) / step_minutes) + 1) * step_minutes
        can_be_upfront = get_parent_shipment_id().isNull() & (
            threshold < sentinel_threshold
        )
        return (
            when(can_be_upfront, greatest(threshold, lit(step_minutes)))
            .otherwise(sentinel_threshold)
            .cast("int")
        )

    lines = items.filter(is_rejected(params, params.home_delivery_store)).select(
        "external_order_id",
        line_cost().alias("cost"),
        *(get_min_threshold(mode).alias(mode) for mode in MINUTE_MODES),
    )
    is_order_level = grouping("external_order_id") == 0
    aggregates = lines.groupingSets(
        [["external_order_id"], list(MINUTE_MODES)], "external_order_id", *MINUTE_MODES
    ).agg(
        when(is_order_level, 1).alias("orders"),
        when(~is_order_level, count("*")).alias("lines"),
        when(~is_order_level, F.sum("cost")).alias("cost"),
        *(F.min(mode).alias(f"lowest_{mode}") for mode in MINUTE_MODES),
    )
    measures = ["lines", "orders", "cost"]
    keys = ["threshold_minutes", "minute_mode"]
    min_thresholds = [col(f"lowest_{mode}").alias(mode) for mode in MINUTE_MODES]
    threshold_grid = items.sparkSession.range(
        step_minutes, sentinel_threshold, step_minutes, numPartitions=1
    ).select(
        col("id").cast("int").alias("threshold_minutes"),
        explode(lit(list(MINUTE_MODES))).alias("minute_mode"),
    )
    increments = (
        aggregates.unpivot(measures, min_thresholds, "minute_mode", "threshold_minutes")
        .unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(coalesce_zero(F.sum(measure)).alias(measure) for measure in measures))
    )
    cumulative_window = Window.partitionBy("minute_mode").orderBy("threshold_minutes")
    following_window = cumulative_window.rowsBetween(1, Window.unboundedFollowing)
    return increments.select(
        *keys,
        *(
            F.sum(name).over(cumulative_window).alias(f"upfront_{name}")
            for name in measures
        ),
        *(
            coalesce_zero(F.sum(name).over(following_window)).alias(f"store_{name}")
            for name in ("lines", "cost")
        ),
    ).filter(col("threshold_minutes") < sentinel_threshold)
