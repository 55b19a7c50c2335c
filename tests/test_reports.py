"""Test the seven reports against hand-calculated values and cross-report invariants."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlapse.plans import PINNED_PARAMS
from orderlapse.reasons import UPFRONT
from orderlapse.reporting import REPORT_NAMES, Reports, SharedReports
from orderlapse.sources.tables import Sources
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_frames, values
from tests.rows import header, item, uncollected

JULY_1 = datetime(2020, 7, 1, 12)


@pytest.fixture
def reports_of(make_sources):
    def make_reports(items, headers=()):
        return Reports(
            make_sources(store_order_items=items, store_orders=list(headers)),
            PINNED_PARAMS,
        )

    return make_reports


def test_trailing_means_use_row_windows_excluding_current_row(reports_of):
    days = [JULY_1 + timedelta(days=2 * n) for n in range(86)]
    items = [item(do_cancelled=day, unit_price=n) for n, day in enumerate(days, 1)]
    rows = reports_of(items).cancelled_orders_main().orderBy("cancelled_date").collect()
    assert (rows[0].moving_cost, rows[0].var) == (None, None)
    assert (rows[1].moving_cost, rows[1].var) == (1, 1)
    assert rows[85].moving_cost == sum(range(2, 86)) / 84
    assert rows[85].var_4_weeks == pytest.approx(86 / (sum(range(58, 86)) / 28) - 1)


def test_null_costs_are_skipped_and_zero_mean_gives_null_variance(reports_of):
    prices = ["0.10", "0.20", None, "-0.30", "5.00"]
    items = [
        item(do_cancelled=JULY_1 + timedelta(n), unit_price=p)
        for n, p in enumerate(prices)
    ]
    rows = reports_of(items).cancelled_orders_main().orderBy("cancelled_date").collect()
    assert (rows[2].cost, rows[2].var) == (None, None)
    assert rows[3].moving_cost == pytest.approx(0.15)
    assert (rows[4].moving_cost, rows[4].var) == (0, None)


def test_fiscal_labels_for_dates_inside_and_outside_calendar(reports_of):
    reports = reports_of(
        [item(do_cancelled="2020-07-15"), item(do_cancelled="2022-10-01")]
    )
    assert values(
        reports.cancelled_orders_dim(), "year", "period_week", "fy_period_week"
    ) == [
        (None, None, None),
        (2021, "P1 - W3", "FY21P1W3"),
    ]
    summary = reports.cancelled_orders_summary().collect()
    assert [(row.date_range, row.period_number) for row in summary] == [
        ("2020-07-13 -- 2020-07-19", "P1"),
        (None, None),
    ]


def test_order_share_can_exceed_one_and_is_null_without_denominator(reports_of):
    items = [
        uncollected(),
        uncollected(unit_price=None),
        uncollected(do_cancelled="2020-07-02"),
    ]
    store_df = reports_of(items, [header()]).store_cancellation_ordershare()
    assert values(store_df, *store_df.columns[3:]) == [
        (date(2020, 7, 1), 10, 2.0),
        (date(2020, 7, 2), 10, None),
    ]


def test_combined_report_inner_joins_store_and_upfront_reports(reports_of):
    items = [item(), uncollected(), uncollected(do_cancelled="2020-07-02")]
    headers = [header(), header(do_packing=None)]
    combined_df = reports_of(items, headers).cancelled_amount_ordershare()
    assert values(combined_df, *combined_df.columns[3:]) == [
        (date(2020, 7, 1), "FY21P1W1", 10, 1.0, 10, 0.5, 20, 1.5)
    ]


def test_weekly_report_counts_orders_once_per_day_and_lines_once_per_reason(reports_of):
    items = [
        item(external_order_id="A", quantity_ready_to_collect=1),
        item(external_order_id="A", do_cancelled="2020-07-02"),
    ]
    headers = [header(), header(do_packing="2020-07-03 10:00:00")]
    week_df = reports_of(items, headers).cancelled_orders_week()
    assert values(
        week_df, "cancelled_orders", "total_orders", "cancellation_amout"
    ) == [(2, 1, 30)]


def test_last_year_lags_52_rows_defaults_to_zero_and_preserves_nulls(reports_of):
    weeks = [0, *range(2, 54)]
    items = [
        item(do_cancelled=JULY_1 + timedelta(weeks=n), unit_price=n + 1) for n in weeks
    ]
    rows = reports_of(items).cancelled_orders_summary().collect()
    last_year = [
        (r.cancelled_orders_ly, r.total_orders_ly, r.cancellation_amout_ly)
        for r in rows
    ]
    assert last_year == [(0, 0, 0)] * 52 + [(1, None, 1)]
    assert (rows[52].year, rows[52].week) == (2022, 2)


def test_shared_reports_match_standalone_reports(spark, awkward_folder):
    sources = Sources.in_folder(spark, awkward_folder)
    shared = SharedReports(sources, PINNED_PARAMS)
    standalone = Reports(sources, PINNED_PARAMS)
    for name in REPORT_NAMES:
        assert_same_frames(shared[name], standalone[name])


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(seed=st.integers(), lines=st.integers(4, 200))
def test_costs_and_dates_reconcile_across_reports(make_sources, seed, lines):
    reports = SharedReports(
        make_sources(**generate_edge_case_tables(seed, lines)), PINNED_PARAMS
    )
    main, store, upfront, combined, dim, week, summary = (
        reports[name].collect() for name in REPORT_NAMES
    )

    def get_dates(rows):
        return {row.cancelled_date for row in rows}

    daily_costs = Counter()
    for row in main:
        daily_costs[row.cancelled_date, row.return_reason == UPFRONT] += row.cost or 0
    assert all(
        (r.store_cancellation_amount or 0) == daily_costs[r.cancelled_date, False]
        for r in store
    )
    assert all(
        (r.upfront_cancellation_amout or 0) == daily_costs[r.cancelled_date, True]
        for r in upfront
    )
    assert sum(row.cancellation_amout or 0 for row in week) == sum(daily_costs.values())
    assert get_dates(dim) == get_dates(main) == get_dates(store) | get_dates(upfront)
    assert get_dates(combined) == get_dates(store) & get_dates(upfront)
    assert {row[:8] for row in summary} == set(map(tuple, week))
