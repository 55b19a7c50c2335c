"""Display labels for the fiscal ``year``, ``period`` and ``week`` columns.

Numbers are not zero-padded, so sort by the numeric columns rather than the labels. Labels are null
for dates missing from the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, date_sub, lit, substring


def period_number() -> Column:
    """Return the period label, e.g. ``P1``."""
    return _concat_label("P", col("period")).alias("period_number")


def period_week() -> Column:
    """Return the period and week label, e.g. ``P1 - W3``."""
    return _concat_label("P", col("period"), " - W", col("week")).alias("period_week")


def fy_period_week() -> Column:
    """Return the fiscal year, period and week label, e.g. ``FY21P1W3``."""
    short_year = substring(col("year").cast("string"), -2, 2)
    label = _concat_label("FY", short_year, "P", col("period"), "W", col("week"))
    return label.alias("fy_period_week")


def date_range() -> Column:
    """Return the seven-day range ending on ``week_end``, e.g. ``2020-06-29 -- 2020-07-05``."""
    return _concat_label(date_sub("week_end", 6), " -- ", col("week_end")).alias(
        "date_range"
    )


def _concat_label(*parts: str | Column) -> Column:
    return concat(*(lit(part).cast("string") for part in parts))
