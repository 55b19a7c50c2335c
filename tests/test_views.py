"""Tests that report views match the reports for any parameters and reflect current source data."""

from datetime import date, datetime
from pathlib import Path

import pytest

from orderlapse.jobs.merge import merge_changes
from orderlapse.jobs.views import describe_views, register_views
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.plans.reports import cancelled_orders_main, register_report_views
from orderlapse.plans.sql import statement
from orderlapse.reporting import REPORT_NAMES, SharedReports
from orderlapse.session import run_concurrently
from orderlapse.sources.schemas import ITEMS, SourceError
from orderlapse.sources.tables import Sources
from tests.compare import assert_same_frames, assert_same_rows, run_sql, values
from tests.metrics import count_input_rows, count_shuffled_rows, task_metrics
from tests.rows import add_rows, item

NON_DEFAULT_PARAMS = ReportParams(
    as_of=date(2021, 1, 1),
    has_cutoff=False,
    history_start=datetime(2021, 3, 14, 2, 30),
    home_delivery_store="9996",
    click_collect_store="it's\\",
    upfront_minutes=-3,
    minute_mode="elapsed",
    long_span=5,
    short_span=2,
    year_ago_rows=3,
)


@pytest.mark.parametrize(
    "params",
    [PINNED_PARAMS, DEFAULT_PARAMS, NON_DEFAULT_PARAMS],
    ids=["pinned", "today", "changed"],
)
def test_views_match_reports(spark, awkward_folder, params):
    sources = Sources.in_folder(spark, awkward_folder)
    reports = SharedReports(sources, params)
    df_pairs = [
        (spark.table(name), reports[name]) for name in register_views(sources, params)
    ]
    run_concurrently(spark, lambda pair: assert_same_frames(*pair), df_pairs)


def test_describe_views_matches_reference_sql_after_reregistration(
    spark, awkward_folder
):
    for _ in range(2):
        register_views(Sources.in_folder(spark, awkward_folder), PINNED_PARAMS)
    expected = []
    for name in REPORT_NAMES:
        columns, rows = run_sql(awkward_folder, statement(name))
        for index, column in enumerate(columns):
            non_null_count = sum(row[index] is not None for row in rows)
            expected.append((name, index + 1, column, len(rows), non_null_count))
    assert_same_rows(describe_views(spark).collect(), expected)


@pytest.mark.parametrize(
    "params", [PINNED_PARAMS, DEFAULT_PARAMS], ids=["pinned", "today"]
)
def test_register_report_views_scans_items_once_and_keeps_views_up_to_date(
    spark, make_sources, params
):
    edge_case_items = [item()] * 2 + [
        item(external_order_id=None),
        item(str_id="9996", unit_price=None),
    ]
    regular_items = [item() for _ in range(1000)] + [item(do_cancelled=None)] * 9000
    sources = make_sources(store_order_items=edge_case_items + regular_items)
    with task_metrics(spark) as shared_scan_metrics:
        rows = register_report_views(
            spark, Path(sources.places[ITEMS]).parent, params
        ).collect()
    with task_metrics(spark) as baseline_metrics:
        assert_same_rows(rows, describe_views(spark).collect())
    assert (
        count_input_rows(shared_scan_metrics)
        < 20_000
        < count_input_rows(baseline_metrics)
    )
    assert (
        count_shuffled_rows(shared_scan_metrics)
        < count_shuffled_rows(baseline_metrics) + 100
    )
    add_rows(sources, ITEMS, [item()])
    assert values(spark.table("cancelled_orders_main"), "cost") == [None, 10_040]


def test_views_reflect_new_source_files(spark, make_sources):
    sources = make_sources()
    register_views(sources)
    for expected_amount in (10, 20):
        add_rows(sources, ITEMS, [item()])
        assert values(
            spark.table("cancelled_orders_summary"), "cancellation_amout"
        ) == [expected_amount]


def test_single_report_view_reflects_new_source_files(spark, make_sources):
    sources = make_sources(store_order_items=[item()])
    cancelled_orders_main(spark, str(Path(sources.places[ITEMS]).parent))
    add_rows(sources, ITEMS, [item()])
    assert values(spark.table("cancelled_orders_main"), "cost") == [20]


def test_register_views_rejects_stored_source(spark, make_sources, output):
    file_sources = make_sources(store_order_items=[item()])
    merge_changes(file_sources, output)
    with pytest.raises(SourceError, match="cannot follow"):
        register_views(
            Sources(spark, file_sources.places | {ITEMS: f"stored:{output}/{ITEMS}"})
        )


def test_persistent_views_reflect_catalog_table_inserts_in_another_session(
    spark, make_sources
):
    file_sources = make_sources(store_order_items=[item()])
    spark.sql("CREATE DATABASE live_reports")
    file_sources.items.write.saveAsTable("live_lines")
    sources = Sources(spark, file_sources.places | {ITEMS: "table:default.live_lines"})
    register_views(sources, database="live_reports")

    other_session = spark.newSession()
    for expected_amount in (20, 40):
        other_session.sql("INSERT INTO live_lines SELECT * FROM live_lines")
        assert values(
            other_session.table("live_reports.cancelled_orders_main"), "cost"
        ) == [expected_amount]
