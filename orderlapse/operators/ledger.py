"""Append-only ledger of each order line's contribution to the daily cost.

An entry records ``MEASURES`` for a line, date and reason, along with the ``change_id`` that
caused it (null for opening entries). Entries are never updated: a change appends a reversal of
the line's balance together with its new value. The count of lines with a cost distinguishes a
total of 0 from an unknown total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode_outer, lit, when

from orderlapse.functions.money import MONEY_TYPE, line_cost, coalesce_zero, sum_or_zero
from orderlapse.operators.changes import is_deleted, get_latest_changes
from orderlapse.operators.classify import (
    cancelled_date,
    cancelled_lines,
    get_line_reasons,
)
from orderlapse.operators.daily import DATE_REASON_KEYS
from orderlapse.operators.joins import broadcast_if_small
from orderlapse.params import ReportParams

MEASURES = ("line_count", "priced_lines", "cost")
ENTRY_KEY = ("line_id", *DATE_REASON_KEYS)
ENTRY_SCHEMA = (
    "line_id bigint, cancelled_date date, return_reason string, line_count bigint, "
    f"priced_lines bigint, cost {MONEY_TYPE}, change_id bigint"
)


def build_opening_entries(items: DataFrame, params: ReportParams) -> DataFrame:
    """Build an opening ledger entry for each cancelled line in ``items``."""
    lines = cancelled_lines(items, params).withColumn(
        "change_id", lit(None).cast("bigint")
    )
    return _to_ledger_entries(lines)


def build_candidate_entries(changes: DataFrame, params: ReportParams) -> DataFrame:
    """Build entries holding the latest value of each line in a batch of changes."""
    reasons = when(~is_deleted(), array_compact(array(*get_line_reasons(params))))
    # Deleted and unclassified lines still get an entry so that their change_id is recorded.
    candidates = get_latest_changes(changes).select(
        "line_id",
        "change_id",
        line_cost().alias("cost"),
        cancelled_date(),
        explode_outer(reasons).alias("return_reason"),
    )
    return _to_ledger_entries(candidates)


def build_correcting_entries(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build the delta entries that apply ``candidates`` to the ledger.

    A candidate is ignored unless it is newer than the last change recorded for its line.
    """
    changed_line_ids = broadcast_if_small(candidates.select("line_id"))
    reversals = (
        ledger.join(changed_line_ids, "line_id", "left_semi")
        .withColumns({measure: -col(measure) for measure in MEASURES})
        .withColumnRenamed("change_id", "booked_id")
    )
    deltas = _sum_measures(
        reversals.unionByName(candidates, allowMissingColumns=True),
        ENTRY_KEY,
        *(F.max(name).alias(name) for name in ("change_id", "booked_id")),
    )
    line_window = Window.partitionBy("line_id")
    with_latest_ids = deltas.withColumns(
        {name: F.max(name).over(line_window) for name in ("change_id", "booked_id")}
    )
    is_newer = col("booked_id").isNull() | (col("change_id") > col("booked_id"))
    return with_latest_ids.filter(is_newer).drop("booked_id")


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Compact the ledger to one net entry per line, date and reason."""
    return _sum_measures(ledger, ENTRY_KEY, F.max("change_id").alias("change_id"))


def compute_balances(entries: DataFrame) -> DataFrame:
    """Sum entries or previous balances per date and reason, dropping groups with no lines left."""
    balances = _sum_measures(entries, DATE_REASON_KEYS).filter(col("line_count") > 0)
    return balances.withColumn("cost", when(col("priced_lines") > 0, col("cost")))


def _to_ledger_entries(lines: DataFrame) -> DataFrame:
    has_reason = col("return_reason").isNotNull()
    cost = when(has_reason, col("cost").cast(MONEY_TYPE))
    return lines.select(
        *ENTRY_KEY,
        has_reason.cast("bigint").alias("line_count"),
        cost.isNotNull().cast("bigint").alias("priced_lines"),
        coalesce_zero(cost).alias("cost"),
        "change_id",
    )


def _sum_measures(
    entries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("priced_lines").alias("priced_lines"),
        sum_or_zero("cost").alias("cost"),
        *extra_aggs,
    )
