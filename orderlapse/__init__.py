"""Analytics on cancelled e-commerce order lines, built on Spark."""

from orderlapse.params import ReportParams
from orderlapse.reporting import REPORT_NAMES, Reports, SharedReports
from orderlapse.sources.tables import Sources

__all__ = ["REPORT_NAMES", "ReportParams", "Reports", "SharedReports", "Sources"]
