"""Bounds of the reporting window.

Both bounds are exclusive. They are constant-folded and compared with the raw columns, so the
predicates can be pushed down to the scan.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import current_date, date_add, date_sub, lit

from orderlapse.functions.clock import timestamp_ntz_literal
from orderlapse.params import ReportParams

# Subtracted from midnight at the start of the reporting day to get the cutoff.
CUTOFF_OFFSET = timedelta(seconds=1)


def as_of_date(params: ReportParams) -> Column:
    """Return the ``as_of`` date, defaulting to the current date."""
    return (
        lit(params.as_of.isoformat()).cast("date") if params.as_of else current_date()
    )


def history_start_date(params: ReportParams) -> Column:
    """Return the first date of the reporting window."""
    return timestamp_ntz_literal(params.history_start).cast("date")


def history_end_date(params: ReportParams) -> Column:
    """Return the last date of the reporting window, which is the day before ``as_of``."""
    return date_sub(as_of_date(params), 1)


def is_before_cutoff(ts: Column, params: ReportParams) -> Column:
    """Check whether ``ts`` is non-null and before the cutoff, if there is one."""
    if not params.has_cutoff:
        return ts.isNotNull()
    return ts < as_of_date(params).cast("timestamp_ntz") - lit(CUTOFF_OFFSET)


def is_in_reporting_window(ts: Column, params: ReportParams) -> Column:
    """Check whether ``ts`` is after ``history_start`` and before the cutoff."""
    return (ts > timestamp_ntz_literal(params.history_start)) & is_before_cutoff(
        ts, params
    )


def earliest_as_of_date(ts: Column) -> Column:
    """Return the earliest ``as_of`` date whose cutoff is after ``ts``."""
    return date_add((ts + lit(CUTOFF_OFFSET)).cast("date"), 1)
