"""Expose the reports as SQL views over the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce
from string import Template

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, map_from_arrays, posexplode

from orderlapse.functions.bounds import CUTOFF_OFFSET
from orderlapse.functions.money import MONEY_TYPE
from orderlapse.jobs.view_text import SHARED_TEMPLATES, VIEW_TEMPLATES
from orderlapse.operators.classify import (
    CANCELLED_REMARK,
    CANCELLED_STATUS,
    NO_PARENT_ID,
)
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.reasons import SHORT_NAMES
from orderlapse.reporting import REPORT_NAMES
from orderlapse.session import run_concurrently
from orderlapse.sources.schemas import CALENDAR, HEADERS, ITEMS
from orderlapse.sources.tables import Sources


def register_views(
    sources: Sources,
    params: ReportParams = DEFAULT_PARAMS,
    database: str | None = None,
    names: Sequence[str] = REPORT_NAMES,
) -> list[str]:
    """Create or replace the report views and return their qualified names.

    The views are not materialized: each query reads the current source tables and, unless ``as_of``
    is set, uses the current date. Views are permanent if ``database`` is given, otherwise temporary.
    """
    template_params = _build_template_params(sources, params)
    view_type, prefix = ("VIEW", f"{database}.") if database else ("TEMPORARY VIEW", "")

    def create_view(name: str) -> str:
        query = Template(VIEW_TEMPLATES[name]).substitute(template_params)
        sources.spark.sql(f"CREATE OR REPLACE {view_type} {prefix}{name} AS {query}")
        return prefix + name

    return run_concurrently(sources.spark, create_view, names)


def describe_views(
    spark: SparkSession, names: Sequence[str] = REPORT_NAMES
) -> DataFrame:
    """Return one row per view column with the view's row count and the column's non-null count."""

    def describe_view(name: str) -> DataFrame:
        view_df = spark.table(name)
        non_null_counts = map_from_arrays(
            lit(view_df.columns), array(*map(count, view_df.columns))
        )
        counts_df = view_df.agg(
            count("*").alias("row_count"), non_null_counts.alias("filled")
        )
        return counts_df.select("row_count", posexplode("filled")).select(
            lit(name).alias("view_name"),
            (col("pos") + 1).alias("column_position"),
            col("key").alias("column_name"),
            "row_count",
            col("value").alias("filled_rows"),
        )

    return reduce(DataFrame.unionByName, run_concurrently(spark, describe_view, names))


def describe_views_single_scan(
    sources: Sources,
    params: ReportParams = DEFAULT_PARAMS,
    names: Sequence[str] = REPORT_NAMES,
) -> DataFrame:
    """Eagerly evaluate :func:`describe_views`, scanning the order lines once for all views.

    Shared subqueries are persisted so that Spark computes them only once. They are cached on disk
    because the cancelled lines grow with the table, and are unpersisted before returning so that
    later queries on the views read from the source tables.
    """
    spark = sources.spark
    template_params = _build_template_params(sources, params)
    with ExitStack() as stack:
        for template in SHARED_TEMPLATES:
            shared_df = spark.sql(Template(template).substitute(template_params))
            shared_df.persist(StorageLevel.DISK_ONLY)
            stack.callback(shared_df.unpersist)
            # Materialize the cache now so the view queries don't race to populate it.
            shared_df.write.format("noop").mode("append").save()
        stats_df = describe_views(spark, names)
        return spark.createDataFrame(stats_df.toArrow(), stats_df.schema)


def _build_template_params(sources: Sources, params: ReportParams) -> dict[str, object]:
    string_params = {name: reason for reason, name in SHORT_NAMES.items()} | {
        "home_delivery_store": params.home_delivery_store,
        "click_collect_store": params.click_collect_store,
        "no_parent": NO_PARENT_ID,
        "cancelled_remark": CANCELLED_REMARK,
        "cancelled_status": CANCELLED_STATUS,
    }
    as_of_sql = f"DATE '{params.as_of}'" if params.as_of else "current_date()"
    cutoff_sql = (
        f"CAST({as_of_sql} AS TIMESTAMP_NTZ) - INTERVAL {CUTOFF_OFFSET.seconds} SECONDS"
    )
    # Counting minute boundaries is equivalent to measuring from order_date truncated to the minute.
    order_minute_sql = (
        "(order_date - make_dt_interval(0, 0, 0, extract(SECOND FROM order_date)))"
    )
    return {name: _quote_sql_string(value) for name, value in string_params.items()} | {
        "items": sources.sql_name(ITEMS),
        "headers": sources.sql_name(HEADERS),
        "calendar": sources.sql_name(CALENDAR),
        "history_start": f"TIMESTAMP_NTZ '{params.history_start}'",
        "is_before_cutoff": f"< {cutoff_sql}" if params.has_cutoff else "IS NOT NULL",
        "minutes_start": (
            order_minute_sql if params.minute_mode == "boundary" else "order_date"
        ),
        "upfront_limit": f"INTERVAL {params.upfront_minutes} MINUTES",
        "long_span": params.long_span,
        "short_span": params.short_span,
        "year_ago_rows": params.year_ago_rows,
        "money": MONEY_TYPE,
    }


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
