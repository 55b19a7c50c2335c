"""Cancellation metrics on the fiscal calendar: rollups, running totals and comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    datediff,
    first,
    grouping,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    when,
)

from orderlapse.functions.money import (
    line_cost,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from orderlapse.operators.classify import cancelled_date, count_matching_rules
from orderlapse.operators.daily import DATE_REASON_KEYS, daily_cost_by_reason
from orderlapse.operators.fiscal import (
    FISCAL_LEVELS,
    FISCAL_WEEK,
    fiscal_level,
    with_fiscal_columns,
)
from orderlapse.operators.reports import WEEK_MEASURES
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.reasons import REASONS, SHORT_NAMES

ALL_REASONS = "All"


def compute_fiscal_rollup(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up lines, exact distinct orders and cost to every fiscal level, by reason and overall.

    A distinct count over eight grouping sets would shuffle every order eight times. Instead, each
    order's few rows are sorted once, its first row in each group of each level is flagged, and
    the flags are summed like any other additive measure.
    """
    per_order = (
        with_fiscal_columns(lines, calendar)
        .groupBy("external_order_id", "return_reason", *FISCAL_WEEK)
        .agg(count("*").alias("line_count"), F.sum("cost").alias("cost"))
    )
    first_row_flags = _flag_first_rows_by_level(
        "all", "external_order_id"
    ) | _flag_first_rows_by_level("reason", "external_order_id", "return_reason")
    weekly = (
        per_order.withColumns(first_row_flags)
        .groupBy("return_reason", *FISCAL_WEEK)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "cost", *first_row_flags)
            )
        )
    )
    grouping_sets = [
        [*keys, *reason_keys]
        for keys in FISCAL_LEVELS.values()
        for reason_keys in (["return_reason"], [])
    ]
    scope = when(grouping("return_reason") == 1, "all").otherwise("reason")
    order_counts = create_map(
        *(expr for name in first_row_flags for expr in (lit(name), F.sum(name)))
    )
    rollup = weekly.groupingSets(grouping_sets, *FISCAL_WEEK, "return_reason").agg(
        fiscal_level().alias("fiscal_level"),
        F.sum("line_count").alias("line_count"),
        order_counts[concat_ws("_", scope, fiscal_level())].alias("order_count"),
        total("cost").alias("cost"),
    )
    reason = coalesce("return_reason", lit(ALL_REASONS)).alias("return_reason")
    return rollup.select(
        "fiscal_level", *FISCAL_WEEK, reason, "line_count", "order_count", "cost"
    )


def _flag_first_rows_by_level(scope: str, *partition_keys: str) -> dict[str, Column]:
    """Return a 0/1 flag per fiscal level, marking each group's first row per ``partition_keys``."""
    window = Window.partitionBy(*partition_keys).orderBy(*FISCAL_WEEK)
    first_row_flags = {}
    for level, keys in FISCAL_LEVELS.items():
        is_first_row = row_number().over(window) == 1
        for key in keys:
            is_first_row |= ~col(key).eqNullSafe(lag(key).over(window))
        first_row_flags[f"{scope}_{level}"] = is_first_row.cast("int")
    return first_row_flags


def compute_to_date_costs(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute week-, period- and year-to-date cost per day and reason, for dates in the calendar."""
    daily = with_fiscal_columns(daily_cost_by_reason(lines), calendar).filter(
        col("year").isNotNull()
    )
    daily = daily.select(
        *DATE_REASON_KEYS, *FISCAL_WEEK, coalesce_zero("cost").alias("cost")
    )
    # All three windows include reason and year in their partition keys, so they share this shuffle.
    return daily.repartition("return_reason", "year").withColumns(
        {
            f"{level}_to_date": F.sum("cost").over(
                Window.partitionBy("return_reason", *keys).orderBy("cancelled_date")
            )
            for level, keys in FISCAL_LEVELS.items()
            if keys
        }
    )


def compute_weekly_reason_mix(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pivot each fiscal week's cost by reason, breaking ``top_reason`` ties in ``REASONS`` order."""
    by_reason = (
        with_fiscal_columns(lines, calendar)
        .groupBy(*FISCAL_WEEK, "return_reason")
        .agg(sum_or_zero("cost").alias("cost"))
    )
    precedence = -array_position(lit(list(REASONS)), col("return_reason"))
    return by_reason.groupBy(*FISCAL_WEEK).agg(
        *(
            sum_or_zero(when(col("return_reason") == reason, col("cost"))).alias(
                f"{name}_cost"
            )
            for reason, name in SHORT_NAMES.items()
        ),
        total("cost").alias("total_cost"),
        max_by("return_reason", struct("cost", precedence)).alias("top_reason"),
    )


def compare_year_over_year(weekly_report: DataFrame) -> DataFrame:
    """Compare weekly measures with the same week number of the prior year (null if absent)."""
    weekly_totals = (
        weekly_report.filter(col("year").isNotNull())
        .groupBy("year", "week")
        .agg(*(F.sum(measure).alias(measure) for measure in WEEK_MEASURES))
    )
    prior_year_window = Window.partitionBy("week").orderBy("year").rangeBetween(-1, -1)
    comparison = weekly_totals.withColumns(
        {
            f"{measure}_ly": first(measure).over(prior_year_window)
            for measure in WEEK_MEASURES
        }
    )
    amount_delta = col("cancellation_amout") - col("cancellation_amout_ly")
    return comparison.withColumn(
        "amount_change", safe_divide(amount_delta, "cancellation_amout_ly")
    )


def compute_amount_bridge(comparison: DataFrame) -> DataFrame:
    """Decompose each week's year-over-year amount change into volume, share and value effects.

    Takes the output of ``compare_year_over_year``. The cancelled amount is the product of packed
    orders, the cancelled share and the amount per cancelled order. Replacing last year's factors
    with this year's, one at a time, gives three effects that sum to the change. Weeks with a
    missing measure in either year are dropped.
    """
    packed = col("total_orders")
    packed_ly = col("total_orders_ly")
    amount = col("cancellation_amout")
    amount_ly = col("cancellation_amout_ly")
    at_new_volume = amount_ly * safe_divide(packed, packed_ly)
    at_new_share = amount_ly * safe_divide("cancelled_orders", "cancelled_orders_ly")
    return comparison.select(
        "year",
        "week",
        amount_ly.alias("amount_ly"),
        (at_new_volume - amount_ly).alias("volume_effect"),
        (at_new_share - at_new_volume).alias("share_effect"),
        (amount - at_new_share).alias("value_effect"),
        amount.alias("amount"),
    ).dropna()


def compute_cost_development(
    items: DataFrame, calendar: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute cumulative cancelled cost by order age in days for each fiscal week's order cohort.

    Lines that were not cancelled are kept with a null age, so a single scan yields both the
    cancellations and each week's ordered value.
    """
    order_day = to_date("order_date").alias("order_day")
    age_days = when(col("times") > 0, datediff(cancelled_date(), order_day)).alias(
        "age_days"
    )
    daily = (
        items.filter(col("order_date").isNotNull())
        .withColumn("times", count_matching_rules(params))
        .groupBy(order_day, age_days, "times")
        .agg(count("*").alias("lines"), F.sum(line_cost()).alias("value"))
    )
    by_age = (
        with_fiscal_columns(daily, calendar, "order_day")
        .groupBy(*FISCAL_WEEK, "age_days")
        .agg(
            F.sum(col("lines") * col("times")).alias("line_count"),
            sum_or_zero(col("value") * col("times")).alias("cost"),
            sum_or_zero("value").alias("value"),
        )
    )
    cohort_window = Window.partitionBy(*FISCAL_WEEK)
    cumulative = by_age.withColumns(
        {
            "cumulative_cost": F.sum("cost").over(cohort_window.orderBy("age_days")),
            "ordered_value": F.sum("value").over(cohort_window),
        }
    )
    return (
        cumulative.filter(col("age_days").isNotNull())
        .withColumn("cumulative_share", safe_divide("cumulative_cost", "ordered_value"))
        .drop("value")
    )
