"""Export classified order lines for report drill-through."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from orderlapse.functions.clock import timestamp_ntz_literal
from orderlapse.functions.money import line_aggregates
from orderlapse.operators.classify import cancelled_lines
from orderlapse.operators.fiscal import FISCAL_PERIOD, FISCAL_WEEK, with_fiscal_columns
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.sources.stored import PartitionedTable
from orderlapse.sources.tables import Sources

Period = tuple[int, int] | tuple[None, None]


def export_lines(
    sources: Sources,
    output: str,
    params: ReportParams = DEFAULT_PARAMS,
    periods: Collection[Period] | None = None,
) -> DataFrame:
    """Write the lines to ``<output>/cancelled_lines``, partitioned by fiscal year and period.

    ``periods`` limits the export to the given ``(year, period)`` pairs and leaves other partitions
    untouched; ``(None, None)`` selects lines whose date is missing from the calendar. Returns all
    exported lines.
    """
    items_df = sources.items
    if periods is not None:
        items_df = items_df.filter(
            _build_period_pushdown_filter(periods, sources.calendar)
        )
    classified_df = cancelled_lines(items_df, params)
    lines_df = with_fiscal_columns(classified_df, sources.calendar).select(
        *classified_df.columns, *FISCAL_WEEK
    )
    path = f"{output}/cancelled_lines"
    table = PartitionedTable(sources.spark, path, FISCAL_PERIOD, lines_df.schema)
    if periods is None:
        partitions_to_replace = list(table.partitions())
    else:
        partitions_to_replace = [table.partition_name(*period) for period in periods]
        lines_df = lines_df.filter(_is_in_periods(periods, "year", "period"))
    # Rebalance so that small periods get a single file and large ones are split by size.
    table.replace_partitions(
        lines_df.hint("rebalance", *FISCAL_PERIOD), also=partitions_to_replace
    )
    return table.read()


def build_export_manifest(exported_df: DataFrame) -> DataFrame:
    """Summarize the counts, cost and date range of each exported fiscal period."""
    return exported_df.groupBy(*FISCAL_PERIOD).agg(
        *line_aggregates(),
        F.min("cancelled_date").alias("first_date"),
        F.max("cancelled_date").alias("last_date"),
    )


def _is_in_periods(
    periods: Collection[Period], year_col: str, period_col: str
) -> Column:
    predicates = (
        col(year_col).eqNullSafe(y) & col(period_col).eqNullSafe(p) for y, p in periods
    )
    return reduce(or_, predicates, lit(False))


def _build_period_pushdown_filter(
    periods: Collection[Period], calendar_df: DataFrame
) -> Column:
    """Build a pushdown predicate on cancellation time that covers all lines in ``periods``."""
    day = col("calendar_date")
    selected_day = when(
        _is_in_periods(periods, "accounting_year", "accounting_month_number"), day
    )
    min_selected, max_selected, min_date, max_date, num_days = calendar_df.agg(
        F.min(selected_day),
        F.max(selected_day),
        F.min(day),
        F.max(day),
        count_distinct(day),
    ).first()
    predicate = (
        _cancelled_between(min_selected, max_selected) if min_selected else lit(False)
    )
    if (None, None) not in periods:
        return predicate
    is_contiguous = num_days and num_days == (max_date - min_date).days + 1
    return (
        predicate | ~_cancelled_between(min_date, max_date)
        if is_contiguous
        else lit(True)
    )


def _cancelled_between(start_date: date, end_date: date) -> Column:
    bounds = timestamp_ntz_literal(start_date), timestamp_ntz_literal(
        datetime.combine(end_date, time.max)
    )
    return col("do_cancelled").between(*bounds)
