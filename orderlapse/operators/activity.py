"""Daily order activity events, the shared input for all order counts.

An activity DataFrame has the columns ``day``, ``kind`` and ``external_order_id``. Headers produce
the kinds ``packed`` and ``created``. Cancelled lines produce ``cancelled``, or ``store`` and
``upfront`` when split by side, and also include their ``cost``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, to_date, when

from orderlapse import reasons
from orderlapse.functions.bounds import is_in_reporting_window
from orderlapse.params import ReportParams

PACKED, CREATED = "packed", "created"
CANCELLED = "cancelled"
STORE = "store"
UPFRONT = "upfront"

MILESTONE_TIME_COLUMNS = {PACKED: "do_packing", CREATED: "do_created"}


def is_upfront() -> Column:
    """Return whether a cancellation is upfront; all other reasons count as store cancellations."""
    return col("return_reason") == reasons.UPFRONT


def get_header_activity(
    headers: DataFrame,
    params: ReportParams,
    kinds: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return shipment milestones in the reporting window, with their ``time``, in a single scan."""
    timestamps = {kind: col(MILESTONE_TIME_COLUMNS[kind]) for kind in kinds}
    id_cols = [*keep, "external_order_id"]
    return (
        headers.filter(
            reduce(
                or_, (is_in_reporting_window(ts, params) for ts in timestamps.values())
            )
        )
        .unpivot(
            id_cols, [ts.alias(kind) for kind, ts in timestamps.items()], "kind", "time"
        )
        .filter(is_in_reporting_window(col("time"), params))
        .withColumn("day", to_date("time"))
    )


def get_line_activity(
    lines: DataFrame, by_side: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert cancelled lines to activity events."""
    kind = when(is_upfront(), UPFRONT).otherwise(STORE) if by_side else lit(CANCELLED)
    day = col("cancelled_date").alias("day")
    return lines.select(*keep, "external_order_id", kind.alias("kind"), day, "cost")


def union_cancelled_and_packed(
    lines: DataFrame, headers: DataFrame, params: ReportParams, keep: Sequence[str] = ()
) -> DataFrame:
    """Union cancelled and packed activity, so their ratio needs one aggregation and no join."""
    packed = get_header_activity(headers, params, [PACKED], keep).drop("time")
    return get_line_activity(lines, keep=keep).drop("cost").unionByName(packed)


def count_distinct_orders(
    activity: DataFrame, keys: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    """Return exact distinct order counts per ``keys``, with one ``<kind>_orders`` column per kind.

    The large shuffle includes the order ID in its key, which spreads a skewed day or store across
    all tasks. Map-side aggregation combines the rows of a very large order before the shuffle.
    """
    per_order = activity.groupBy(*keys, "external_order_id").agg(
        *(bool_or(col("kind") == kind).alias(kind) for kind in kinds)
    )
    return per_order.groupBy(*keys).agg(
        *(count_if(kind).alias(f"{kind}_orders") for kind in kinds)
    )
