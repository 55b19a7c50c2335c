"""Data quality checks on the source tables and reconciliation of the resulting reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from orderlapse.functions.fingerprint import fingerprint_columns
from orderlapse.functions.money import coalesce_zero, sum_or_zero
from orderlapse.operators.classify import cancelled_date
from orderlapse.operators.fiscal import FISCAL_WEEK, with_fiscal_columns
from orderlapse.operators.grouping import ROWS_PER_TASK, aggregate_in_bounded_tasks


def audit_sources(
    items: DataFrame,
    headers: DataFrame,
    calendar: DataFrame,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per data quality check, with its table's total and failed row counts.

    Each group of checks scans only the columns it needs and aggregates to a single row of counts.
    ``rows_per_task`` is the approximate number of rows each task groups by key; it does not
    affect the results.
    """
    price = col("unit_price")
    quantity = col("quantity")
    created_at = col("do_created")
    cancelled_at = col("do_cancelled")
    item_checks = {
        "items_no_cost": price.isNull() | quantity.isNull(),
        "items_negative": (price < 0) | (quantity < 0),
        "items_created_before_order": created_at < col("order_date"),
        "items_cancelled_before_created": cancelled_at < created_at,
        "items_off_calendar": cancelled_at.isNotNull() & col("year").isNull(),
    }
    flagged_items = with_fiscal_columns(
        items.select("*", cancelled_date()), calendar
    ).select(
        "line_id",
        *fingerprint_columns(items.columns),
        *(check.alias(name) for name, check in item_checks.items()),
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("items", *item_checks)]

    # Aggregate by distinct row, then by line, so one scan covers all checks on `items` alone.
    def aggregate_by_line(df: DataFrame) -> DataFrame:
        distinct_rows = df.groupBy(*df.drop(*item_checks).columns).agg(
            count("*").alias("items"),
            *(count_if(name).alias(name) for name in item_checks),
        )
        return distinct_rows.groupBy("line_id").agg(
            *sum_aggs, _count_duplicates("items", "copies")
        )

    line_counts = aggregate_in_bounded_tasks(
        aggregate_by_line, flagged_items, "line_id", rows_per_task
    )
    orphan_count = F.sum(when(col("headers") == 0, col("lines")))
    counts = _union_by_name(
        [
            line_counts.agg(
                *sum_aggs,
                F.sum("copies").alias("items_repeated_row"),
                _count_duplicates("items", "items_repeated_key"),
            ),
            _count_rows_per_key(items, headers, "external_order_id", rows_per_task).agg(
                orphan_count.alias("items_unknown_order")
            ),
            _count_rows_per_key(items, headers, "shipment_id", rows_per_task).agg(
                orphan_count.alias("items_unknown_shipment"),
                _count_duplicates("headers", "orders_repeated_key"),
            ),
            headers.agg(
                count("*").alias("orders"),
                count_if(col("do_packing") < created_at).alias(
                    "orders_packed_before_created"
                ),
            ),
        ]
    )
    totals = counts.agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in counts.columns)
    )
    check_results = totals.unpivot(
        ["items", "orders"], None, "check_name", "failed_rows"
    )
    is_item_check = col("check_name").startswith("items")
    total_rows = when(is_item_check, col("items")).otherwise(col("orders"))
    return check_results.select(
        "check_name", total_rows.alias("total_rows"), "failed_rows"
    )


def reconcile(
    main: DataFrame,
    store: DataFrame,
    upfront: DataFrame,
    weekly: DataFrame,
    combined: DataFrame,
) -> DataFrame:
    """Reconcile the five reports' amounts per fiscal week, summing each from its own rows.

    The combined daily report omits days with only store or only upfront cancellations; these
    are reported as dropped.
    """
    amount_sources = {
        "main_amount": (main, "cost"),
        "store_amount": (store, "store_cancellation_amount"),
        "upfront_amount": (upfront, "upfront_cancellation_amout"),
        "week_amount": (
            weekly.withColumn("cancelled_date", lit(None)),
            "cancellation_amout",
        ),
        "combined_amount": (combined, "total_store_upfront_cancellation_amount"),
    }
    amounts = _union_by_name(
        report.select(*FISCAL_WEEK, "cancelled_date", coalesce_zero(column).alias(name))
        for name, (report, column) in amount_sources.items()
    )
    # After this aggregation, an amount is null if and only if its report has no row for the day.
    daily_totals = amounts.groupBy(*FISCAL_WEEK, "cancelled_date").agg(
        *(F.sum(name).alias(name) for name in amount_sources)
    )
    main_amount = col("main_amount")
    combined_amount = col("combined_amount")
    weekly_totals = daily_totals.groupBy(*FISCAL_WEEK).agg(
        *(sum_or_zero(name).alias(name) for name in amount_sources),
        count_if(main_amount.isNotNull() & combined_amount.isNull()).alias(
            "dropped_days"
        ),
        count(main_amount).alias("main_days"),
    )
    store_plus_upfront = col("store_amount") + col("upfront_amount")
    is_balanced = (main_amount == col("week_amount")) & (
        main_amount == store_plus_upfront
    )
    return (
        weekly_totals.filter(col("main_days") > 0)
        .drop("main_days")
        .withColumns(
            {"dropped_amount": main_amount - combined_amount, "balanced": is_balanced}
        )
    )


def _count_rows_per_key(
    items: DataFrame, headers: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Count lines and headers per key. Unlike a join, this pre-aggregates hot keys map-side."""
    tagged_keys = _union_by_name(
        [
            items.select(key, lit(1).alias("line")),
            headers.select(key, lit(1).alias("header")),
        ]
    )
    count_aggs = count("line").alias("lines"), count("header").alias("headers")
    return aggregate_in_bounded_tasks(
        lambda df: df.groupBy(key).agg(*count_aggs), tagged_keys, key, rows_per_task
    )


def _count_duplicates(count_col: str, output_col: str) -> Column:
    """Count duplicate rows, excluding the first row of each group."""
    return F.sum(greatest(col(count_col) - 1, lit(0))).alias(output_col)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
