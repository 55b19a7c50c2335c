"""Classify cancelled order lines by reason.

Three rules apply. A line booked to the home-delivery or click-and-collect rejection store is a
rejection of that type. A line cancelled after it was ready for collection is classified as not
collected, regardless of store. A line can be both, in which case it counts under both reasons.

The rules are plain column expressions, so one scan evaluates all of them, in batch or streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    nullif,
    to_date,
    trim,
    when,
)

from orderlapse import reasons
from orderlapse.functions.bounds import (
    is_before_cutoff,
    earliest_as_of_date,
    is_in_reporting_window,
)
from orderlapse.functions.clock import minutes_between
from orderlapse.functions.money import line_cost
from orderlapse.params import DEFAULT_PARAMS, ReportParams

# Values written by the order-management system: the sentinel for a shipment with no parent, the
# remark on an outright cancellation, and the status of a cancelled line.
NO_PARENT_ID = "0"
CANCELLED_REMARK = "Cancelled"
CANCELLED_STATUS = "ItemCancelled"

LINE_ID_COLUMNS = ("line_id", "shipment_id", "external_order_id", "str_id")


def cancelled_date() -> Column:
    """Return the date on which a line was cancelled."""
    return to_date("do_cancelled").alias("cancelled_date")


def get_parent_shipment_id() -> Column:
    """Return the ID of the shipment this one was rerouted from, or null if there is none."""
    return nullif(col("parent_shipment_id"), lit(NO_PARENT_ID))


def minutes_to_create(mode: str) -> Column:
    """Return the minutes between order placement and shipment creation."""
    return minutes_between(col("order_date"), col("do_created"), mode)


def is_rejected(params: ReportParams, store_id: str | None = None) -> Column:
    """Return whether a line was cancelled at the given rejection store (either one by default)."""
    return (
        col("str_id").isin(*([store_id] if store_id else params.rejection_stores))
        & is_in_reporting_window(col("do_created"), params)
        & is_before_cutoff(col("do_cancelled"), params)
    )


def is_not_collected(params: ReportParams) -> Column:
    """Return whether a line was cancelled after units were ready for collection."""
    return _was_ready_to_collect(params) & (trim("ship_status") == CANCELLED_STATUS)


def matches_any_rule(params: ReportParams) -> Column:
    """Return whether a line matches at least one classification rule.

    The first predicate is implied by the second, but enables predicate pushdown because it only
    compares raw columns with literals. Any trim inside it would prevent data skipping.
    """
    return (is_rejected(params) | _was_ready_to_collect(params)) & (
        count_matching_rules(params) > 0
    )


def count_matching_rules(params: ReportParams) -> Column:
    """Count the rules a line matches (0, 1 or 2); reports count the line once per match."""
    rejection_count = when(is_rejected(params), 1).otherwise(0)
    return rejection_count + when(is_not_collected(params), 1).otherwise(0)


def get_line_reasons(params: ReportParams) -> tuple[Column, Column]:
    """Return a line's rejection reason and not-collected reason; either may be null."""
    rejection_reason = when(
        col("str_id") == params.home_delivery_store, _home_delivery_reason(params)
    ).otherwise(_click_collect_reason())
    return (
        when(is_rejected(params), rejection_reason),
        when(is_not_collected(params), reasons.NOT_COLLECTED),
    )


def cancelled_lines(
    items: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    keep: Sequence[str] = LINE_ID_COLUMNS,
) -> DataFrame:
    """Return one row per line and reason: ``keep``, ``cost``, ``cancelled_date``, ``return_reason``."""
    reason = explode(array(*get_line_reasons(params)))
    lines = _select_classified_lines(
        items.filter(matches_any_rule(params)), keep, reason
    )
    return lines.filter(col("return_reason").isNotNull())


def classify_lines_with_reported_from(
    items: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Classify cancelled lines without a cutoff, adding the earliest ``as_of`` that includes each.

    Filtering on ``reported_from <= as_of`` gives the lines of that day's report, so one pass
    over the items supports any number of reporting dates.
    """
    keep = ("external_order_id", "do_created", "do_cancelled")
    latest_event_time = when(
        col("return_reason") == reasons.NOT_COLLECTED, col("do_cancelled")
    ).otherwise(greatest("do_created", "do_cancelled"))
    lines = cancelled_lines(items, params.without_cutoff(), keep)
    return lines.withColumn("reported_from", earliest_as_of_date(latest_event_time))


def home_delivery_lines(
    items: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return home-delivery rejections, with the minutes used to classify them as upfront or store."""
    minutes = minutes_to_create(params.minute_mode).alias("minutes_to_create")
    return _select_classified_lines(
        items.filter(is_rejected(params, params.home_delivery_store)),
        ("line_id", "external_order_id", minutes),
        _home_delivery_reason(params),
    )


def click_collect_lines(
    items: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return rejected click-and-collect lines, cancelled outright or switched to free delivery."""
    return _select_classified_lines(
        items.filter(is_rejected(params, params.click_collect_store)),
        ("line_id", "external_order_id"),
        _click_collect_reason(),
    )


def not_collected_lines(
    items: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    keep: Sequence[str] = ("line_id", "external_order_id", "str_id"),
) -> DataFrame:
    """Return lines that were cancelled after being ready for collection."""
    return _select_classified_lines(
        items.filter(is_not_collected(params)), keep, lit(reasons.NOT_COLLECTED)
    )


def _was_ready_to_collect(params: ReportParams) -> Column:
    return is_in_reporting_window(col("do_cancelled"), params) & (
        col("quantity_ready_to_collect") > 0
    )


def _home_delivery_reason(params: ReportParams) -> Column:
    is_below_threshold = minutes_to_create(params.minute_mode) < params.upfront_minutes
    is_upfront_rejection = get_parent_shipment_id().isNull() & is_below_threshold
    return when(is_upfront_rejection, reasons.UPFRONT).otherwise(reasons.HD_STORE)


def _click_collect_reason() -> Column:
    has_cancelled_remark = trim("modification_description") == CANCELLED_REMARK
    return when(has_cancelled_remark, reasons.CC_STORE).otherwise(reasons.CC_FREE)


def _select_classified_lines(
    items: DataFrame, keep: Sequence[str | Column], reason: Column
) -> DataFrame:
    return items.select(
        *keep,
        line_cost().alias("cost"),
        cancelled_date(),
        reason.alias("return_reason"),
    )
