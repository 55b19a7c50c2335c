"""Business parameters shared by all reports."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import SparkSession

MINUTE_MODES = ("boundary", "elapsed")


@dataclass(frozen=True)
class ReportParams:
    """Reporting window and classification settings.

    Attributes:
        as_of: The reporting date. Only timestamps strictly before the *cutoff*, 23:59:59 on the
            previous day, are included. ``None`` means the current date in the session time
            zone, evaluated at query time so that views roll forward automatically.
        has_cutoff: ``False`` disables the cutoff, for metrics that include today.
        history_start: Exclusive lower bound on timestamps.
        home_delivery_store: The store ID assigned to rejected home deliveries.
        click_collect_store: The store ID assigned to rejected click-and-collect lines.
        upfront_minutes: A home delivery rejected less than this many minutes after the order,
            without having been forwarded, is an upfront rejection rather than a store rejection.
        minute_mode: ``"boundary"`` counts minute boundaries crossed, so 10:00:59 to 10:45:00
            is 45 minutes; ``"elapsed"`` counts whole elapsed minutes, giving 44.
        long_span: Window length of the long trailing mean.
        short_span: Window length of the short trailing mean.
        year_ago_rows: Lag, in weekly rows, for the summary's year-over-year comparison.
    """

    as_of: date | None = None
    has_cutoff: bool = True
    history_start: datetime = datetime(2020, 6, 29)
    home_delivery_store: str = "9999"
    click_collect_store: str = "9996"
    upfront_minutes: int = 45
    minute_mode: str = "boundary"
    long_span: int = 84
    short_span: int = 28
    year_ago_rows: int = 52

    def __post_init__(self) -> None:
        if self.minute_mode not in MINUTE_MODES:
            raise ValueError(
                f"minute_mode must be one of {MINUTE_MODES}: {self.minute_mode!r}"
            )
        if min(self.long_span, self.short_span, self.year_ago_rows) < 1:
            raise ValueError(
                "long_span, short_span and year_ago_rows must be at least 1"
            )
        if self.home_delivery_store == self.click_collect_store:
            raise ValueError("the two rejection stores must differ")

    @property
    def rejection_stores(self) -> tuple[str, str]:
        """The IDs of the two virtual stores used only for rejected lines."""
        return self.home_delivery_store, self.click_collect_store

    def on(self, as_of: date) -> ReportParams:
        """Return a copy with the given as-of date."""
        return replace(self, as_of=as_of)

    def without_cutoff(self) -> ReportParams:
        """Return a copy with no upper bound on timestamps."""
        return replace(self, has_cutoff=False)

    def pinned(self, spark: SparkSession) -> ReportParams:
        """Pin an unset ``as_of`` to today, so a job that runs past midnight stays consistent."""
        return (
            self
            if self.as_of
            else self.on(spark.sql("SELECT current_date()").first()[0])
        )


DEFAULT_PARAMS = ReportParams()
