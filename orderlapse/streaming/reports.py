"""Streaming reports that match their batch equivalents over the rows received so far."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, first

from orderlapse.functions.money import total
from orderlapse.operators import reports
from orderlapse.operators.activity import (
    CANCELLED,
    CREATED,
    PACKED,
    STORE,
    UPFRONT,
    get_header_activity,
    get_line_activity,
)
from orderlapse.operators.changes import upsert
from orderlapse.operators.classify import cancelled_lines
from orderlapse.operators.daily import DATE_REASON_KEYS, daily_cost_by_reason
from orderlapse.sources.schemas import HEADERS, ITEMS
from orderlapse.streaming.base import UpsertJob, deduplicate_stream


class MainReportStream(UpsertJob):
    """Daily cost by reason. Upserts changed days and recomputes the trailing averages."""

    table_name = "cancelled_orders_main"

    def _rows(self) -> DataFrame:
        return daily_cost_by_reason(cancelled_lines(self._stream(ITEMS), self.params))

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        daily_costs = upsert(
            self._table.read(version, batch_df.schema), batch_df, DATE_REASON_KEYS
        )
        self._table.replace(
            reports.build_main_report(daily_costs, self.sources.calendar, self.params),
            version,
        )


class OrderCountStream(UpsertJob):
    """Base class for reports on distinct orders per day, computed from lines and headers.

    The two streams are unioned, not joined, so either may run ahead. An order is counted in the
    batch where it first appears for a given day. The state store holds each (day, order) pair seen
    and the daily totals.
    """

    line_kinds: ClassVar[tuple[str, ...]]
    milestones: ClassVar[tuple[str, ...]]

    @abstractmethod
    def _report(self, daily_metrics: DataFrame) -> DataFrame:
        """Build the report from the daily metrics."""

    def _rows(self) -> DataFrame:
        lines = cancelled_lines(self._stream(ITEMS), self.params)
        cancellations = get_line_activity(
            lines, by_side=CANCELLED not in self.line_kinds
        )
        header_activity = get_header_activity(
            self._stream(HEADERS), self.params, self.milestones
        )
        dedup_keys = ["day", "kind", "external_order_id"]
        orders = deduplicate_stream(
            cancellations.select(dedup_keys).union(header_activity.select(dedup_keys))
        )
        amounts = cancellations.drop("external_order_id")
        return (
            orders.unionByName(amounts, allowMissingColumns=True)
            .groupBy("day", "kind")
            .agg(
                count("external_order_id").alias("orders"),
                total("cost").alias("amount"),
            )
        )

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        daily_totals = upsert(
            self._detail.read(version, batch_df.schema), batch_df, ["day", "kind"]
        )
        daily_metrics = (
            self._detail.replace(daily_totals, version)
            .groupBy(col("day").alias("cancelled_date"))
            .pivot("kind", [*self.line_kinds, *self.milestones])
            .agg(first("orders").alias("orders"), first("amount").alias("amount"))
        )
        self._table.replace(self._report(daily_metrics), version)


class AmountReportStream(OrderCountStream):
    """Daily store and upfront amounts and order shares."""

    table_name = "cancelled_amount_ordershare"
    line_kinds = (STORE, UPFRONT)
    milestones = (PACKED, CREATED)

    def _report(self, daily_metrics: DataFrame) -> DataFrame:
        return reports.build_amount_report(daily_metrics, self.sources.calendar)


class SummaryReportStream(OrderCountStream):
    """The weekly summary report with prior-year columns."""

    table_name = "cancelled_orders_summary"
    line_kinds = (CANCELLED,)
    milestones = (PACKED,)

    def _report(self, daily_metrics: DataFrame) -> DataFrame:
        cancellation_days = daily_metrics.filter(col("cancelled_orders") > 0)
        return reports.build_summary_report(
            reports.build_weekly_report(cancellation_days, self.sources.calendar),
            self.params,
        )
