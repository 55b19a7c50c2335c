"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

``timestampdiff`` and ``date_trunc`` first convert these values to the session time zone, which
shifts timestamps that fall in a daylight saving gap. Subtraction does not, so all arithmetic here
is based on it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit

SECONDS_PER_MINUTE = 60


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def minute_index(ts: Column) -> Column:
    """Return the number of whole minutes from the start of year 1 to ``ts``."""
    return (
        (ts - timestamp_ntz_literal(datetime.min))
        .cast("interval minute")
        .cast("bigint")
    )


def minutes_between(start: Column, end: Column, mode: str = "boundary") -> Column:
    """Return the minute boundaries crossed or the floored elapsed minutes, based on ``mode``."""
    if mode == "boundary":
        return minute_index(end) - minute_index(start)
    seconds = (end - start).cast("decimal(20,6)")
    return floor(seconds / SECONDS_PER_MINUTE).cast("bigint")
