"""Build the seven reports from a set of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlapse.operators import daily, reports
from orderlapse.operators.activity import (
    CANCELLED,
    CREATED,
    PACKED,
    STORE,
    UPFRONT,
    is_upfront,
)
from orderlapse.operators.classify import cancelled_lines, home_delivery_lines
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.sources.scratch import materialize
from orderlapse.sources.tables import Sources

# Maps each report name to its amount column.
AMOUNT_COLUMNS = {
    "cancelled_orders_main": "cost",
    "store_cancellation_ordershare": "store_cancellation_amount",
    "upfront_cancellation_ordershare": "upfront_cancellation_amout",
    "cancelled_amount_ordershare": "total_store_upfront_cancellation_amount",
    "cancelled_orders_dim": None,
    "cancelled_orders_week": "cancellation_amout",
    "cancelled_orders_summary": "cancellation_amout",
}
REPORT_NAMES = tuple(AMOUNT_COLUMNS)


class Reports:
    """Lazy reports. Each scans its source tables once, reading only the required rows and columns."""

    def __init__(self, sources: Sources, params: ReportParams = DEFAULT_PARAMS) -> None:
        self.sources = sources
        self.params = params

    def __getitem__(self, name: str) -> DataFrame:
        if name not in REPORT_NAMES:
            raise KeyError(f"{name!r} is none of the reports {REPORT_NAMES}")
        return getattr(self, name)()

    def cancelled_orders_main(self) -> DataFrame:
        """Return daily cost by reason, with its variance from the long and short trailing means."""
        return reports.build_main_report(
            self._costs(), self.sources.calendar, self.params
        )

    def store_cancellation_ordershare(self) -> DataFrame:
        """Return the daily store cancellation amount and share of packed orders."""
        return reports.build_store_report(
            self._figures(STORE, PACKED), self.sources.calendar
        )

    def upfront_cancellation_ordershare(self) -> DataFrame:
        """Return the daily upfront rejection amount and share of created orders."""
        return reports.build_upfront_report(
            self._figures(UPFRONT, CREATED), self.sources.calendar
        )

    def cancelled_amount_ordershare(self) -> DataFrame:
        """Return store and upfront metrics for the days that have both."""
        daily_metrics = self._figures(CANCELLED, PACKED, CREATED)
        return reports.build_amount_report(daily_metrics, self.sources.calendar)

    def cancelled_orders_dim(self) -> DataFrame:
        """Return a dimension of dates with cancellations, used to filter the other reports."""
        return reports.build_date_dimension(self._costs(), self.sources.calendar)

    def cancelled_orders_week(self) -> DataFrame:
        """Return cancelled orders, packed orders and cancelled amount per fiscal week."""
        return reports.build_weekly_report(
            self._figures(CANCELLED, PACKED), self.sources.calendar
        )

    def cancelled_orders_summary(self) -> DataFrame:
        """Return the weekly report with prior-year metrics."""
        return reports.build_summary_report(self.cancelled_orders_week(), self.params)

    def _lines(self, cancellation_type: str) -> DataFrame:
        if cancellation_type == UPFRONT:
            return home_delivery_lines(self.sources.items, self.params).filter(
                is_upfront()
            )
        lines = cancelled_lines(self.sources.items, self.params)
        return lines.filter(~is_upfront()) if cancellation_type == STORE else lines

    def _costs(self) -> DataFrame:
        return daily.daily_cost_by_reason(self._lines(CANCELLED))

    def _figures(self, cancellation_type: str, *milestones: str) -> DataFrame:
        cancellations = daily.aggregate_daily_cancellations(
            self._lines(cancellation_type)
        )
        return daily.join_daily_volumes(
            cancellations, self.sources.headers, self.params, milestones
        )


class SharedReports(Reports):
    """Reports that share a single scan of each large table, for building several together.

    The daily metrics are materialized eagerly, so the reports also stay consistent with each
    other if the sources change in the meantime.
    """

    def __init__(self, sources: Sources, params: ReportParams = DEFAULT_PARAMS) -> None:
        super().__init__(sources, params)
        cancellations = daily.aggregate_daily_cancellations(
            self._lines(CANCELLED), with_reasons=True
        )
        self._all_figures = materialize(
            daily.join_daily_volumes(
                cancellations, sources.headers, params, [PACKED, CREATED]
            )
        )

    def _costs(self) -> DataFrame:
        return daily.extract_costs_by_reason(self._all_figures)

    def _figures(self, cancellation_type: str, *milestones: str) -> DataFrame:
        return self._all_figures
