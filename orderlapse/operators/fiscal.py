"""Helpers for fiscal calendar lookups, validation and updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    grouping,
    inline,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from orderlapse.operators.joins import join_null_safe
from orderlapse.sources.schemas import CALENDAR, SCHEMAS

FISCAL_WEEK = ("year", "period", "week")
FISCAL_PERIOD = ("year", "period")
FISCAL_LEVELS = {
    "week": FISCAL_WEEK,
    "period": FISCAL_PERIOD,
    "year": ("year",),
    "total": (),
}

PERIODS_PER_YEAR = 12
MAX_WEEKS_PER_YEAR = 53


def with_fiscal_columns(
    df: DataFrame, calendar: DataFrame, date_col: str = "cancelled_date"
) -> DataFrame:
    """Add ``year``, ``period``, ``week`` and ``week_end``; null for dates not in the calendar.

    No broadcast hint is used: Spark broadcasts the calendar automatically based on its size.
    """
    fiscal_dates = calendar.select(
        col("calendar_date").alias(date_col),
        col("accounting_year").alias("year"),
        col("accounting_month_number").alias("period"),
        col("accounting_week_number").alias("week"),
        col("calendar_week_end_date").alias("week_end"),
    )
    return df.join(fiscal_dates, date_col, "left")


def fiscal_level() -> Column:
    """Return a row's aggregation level when ``FISCAL_LEVELS`` are used as grouping sets."""
    return (
        when(grouping("year") == 1, "total")
        .when(grouping("period") == 1, "year")
        .when(grouping("week") == 1, "period")
        .otherwise("week")
    )


def find_calendar_errors(raw_calendar: DataFrame) -> DataFrame:
    """Return one row per calendar date and validation error, with that date's row count."""
    date = col("calendar_date")
    next_date = lead(date).over(Window.orderBy(date))
    missing_dates = when(
        datediff(next_date, date) > 1,
        sequence(date_add(date, 1), date_sub(next_date, 1)),
    )
    errors_by_date = _aggregate_errors_by_date(raw_calendar).withColumn(
        "skipped", missing_dates
    )

    def build_error(day: Column, error: Column, row_count: Column) -> Column:
        return struct(
            day.alias("calendar_date"),
            error.alias("fault"),
            row_count.alias("row_count"),
        )

    row_errors = transform(
        "faults", lambda error: build_error(date, error, col("row_count"))
    )
    gap_errors = transform(
        "skipped", lambda day: build_error(day, lit("missing"), lit(0))
    )
    return errors_by_date.select(
        inline(concat(row_errors, coalesce(gap_errors, array())))
    )


def split_valid_calendar_rows(raw_calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw calendar into deduplicated valid rows and rejected rows with their ``faults``.

    A date is still valid if its only error is exact duplicate rows.
    """
    errors_by_date = _aggregate_errors_by_date(raw_calendar).select(
        "calendar_date", array_remove("faults", "repeated").alias("faults")
    )
    joined = join_null_safe(raw_calendar, errors_by_date, ["calendar_date"])
    is_valid = size("faults") == 0
    return joined.filter(is_valid).drop("faults").distinct(), joined.filter(~is_valid)


def _aggregate_errors_by_date(raw_calendar: DataFrame) -> DataFrame:
    columns = SCHEMAS[CALENDAR].names
    days_to_week_end = datediff("calendar_week_end_date", "calendar_date")
    out_of_range = ~col("accounting_month_number").between(1, PERIODS_PER_YEAR) | ~col(
        "accounting_week_number"
    ).between(1, MAX_WEEKS_PER_YEAR)
    conditions = {
        "repeated": count("*") > 1,
        "conflict": F.min(struct(*columns)) != F.max(struct(*columns)),
        "incomplete": least(*map(count, columns)) < count("*"),
        "out_of_range": bool_or(out_of_range),
        "week_end": bool_or(~days_to_week_end.between(0, 6)),
    }
    failed_checks = array_compact(
        array(*(when(condition, error) for error, condition in conditions.items()))
    )
    errors = when(col("calendar_date").isNull(), lit(["incomplete"])).otherwise(
        failed_checks
    )
    return raw_calendar.groupBy("calendar_date").agg(
        count("*").alias("row_count"), errors.alias("faults")
    )
