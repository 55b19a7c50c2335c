"""Publish the reports as tables for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderlapse.functions.money import MONEY_TYPE, total
from orderlapse.operators.quality import reconcile
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.reporting import AMOUNT_COLUMNS, REPORT_NAMES, SharedReports
from orderlapse.session import run_concurrently
from orderlapse.sources.schemas import CALENDAR, HEADERS, ITEMS
from orderlapse.sources.stored import OverwriteTable
from orderlapse.sources.tables import Sources

# Must match the parameter order of `reconcile`.
RECONCILED_REPORTS = (
    "cancelled_orders_main",
    "store_cancellation_ordershare",
    "upfront_cancellation_ordershare",
    "cancelled_orders_week",
    "cancelled_amount_ordershare",
)


def publish_reports(
    sources: Sources,
    output: str,
    params: ReportParams = DEFAULT_PARAMS,
    report_names: Sequence[str] = REPORT_NAMES,
    database: str | None = None,
) -> DataFrame:
    """Run the daily job: validate the sources, then write each report to ``<output>/<name>``.

    If ``database`` is set, each completed report is also registered in the catalog as
    ``<database>.<name>``. Returns the row count and total amount of each published report.
    """
    spark = sources.spark
    sources.check(ITEMS, HEADERS, CALENDAR)
    reports = SharedReports(sources, params)

    def publish_report(name: str) -> DataFrame:
        table = OverwriteTable(spark, f"{output}/{name}")
        report_df = table.replace(reports[name])
        if database:
            table.expose(f"{database}.{name}")
        amount = total(AMOUNT_COLUMNS[name] or lit(None).cast(MONEY_TYPE)).alias(
            "amount"
        )
        return report_df.agg(
            lit(name).alias("report_name"), count("*").alias("row_count"), amount
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, publish_report, report_names)
    )


def read_report(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the latest committed version of the table at ``<base_path>/<name>``."""
    return OverwriteTable(spark, f"{base_path}/{name}").read()


def reconcile_published(spark: SparkSession, output: str) -> DataFrame:
    """Reconcile amounts across the published reports by fiscal week."""
    return reconcile(*(read_report(spark, output, name) for name in RECONCILED_REPORTS))
