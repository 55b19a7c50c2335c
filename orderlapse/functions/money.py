"""Monetary expressions. Amounts are exact decimals; only means and ratios are floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, try_divide

MONEY_TYPE = "decimal(38,2)"


def line_cost() -> Column:
    """Return an order line's unit price times quantity, or null if either is null."""
    return col("unit_price") * col("quantity")


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce_zero(total(amount))


def line_aggregates(cost: Column | str = "cost") -> list[Column]:
    """Return the standard order line aggregates: ``line_count``, ``order_count`` and ``cost``."""
    return [
        count("*").alias("line_count"),
        count_distinct("external_order_id").alias("order_count"),
        total(cost).alias("cost"),
    ]


def coalesce_zero(value: Column | str) -> Column:
    """Return ``value``, replacing null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded double, or null on null input or a zero denominator."""
    numerator, denominator = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def relative_variance(value: Column | str, baseline: Column | str) -> Column:
    """Return ``value`` minus ``baseline``, as a fraction of ``baseline``."""
    return safe_divide(value, baseline) - 1
