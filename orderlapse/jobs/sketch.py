"""Store daily cardinality sketches of cancelled orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlapse.operators.classify import cancelled_lines
from orderlapse.operators.sketches import build_daily_order_sketches
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.sources.stored import OverwriteTable
from orderlapse.sources.tables import Sources


def store_order_sketches(
    sources: Sources, output: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Write one sketch per date to ``<output>/order_sketches`` and return the stored table.

    Distinct order counts for any date range can then be estimated without scanning order lines.
    """
    table = OverwriteTable(sources.spark, f"{output}/order_sketches")
    return table.replace(
        build_daily_order_sketches(cancelled_lines(sources.items, params))
    )
