"""Tests for the analysis operators on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from orderlapse.operators import orders, periods, quality, sensitivity, shares, trailing
from orderlapse.operators.classify import cancelled_lines
from orderlapse.operators.daily import daily_cost_by_reason
from orderlapse.operators.percentiles import compute_exact_percentiles
from orderlapse.params import ReportParams
from orderlapse.plans import PINNED_PARAMS
from orderlapse.plans.trends import weekly_amount_bridge
from orderlapse.reasons import HD_STORE, NOT_COLLECTED, UPFRONT
from tests.compare import values
from tests.rows import header, item, uncollected, write_tables


def july(day):
    return datetime(2020, 7, day, 12)


def test_spike_episodes_exclude_cost_at_threshold_and_span_missing_dates(make_sources):
    prices = {1: "0.70", 2: "1.05", 3: "2.00", 9: "4.00", 10: None, 11: "9.00"}
    rows = [
        item(do_cancelled=july(day), unit_price=price) for day, price in prices.items()
    ]
    costs = daily_cost_by_reason(
        cancelled_lines(make_sources(store_order_items=rows).items)
    )
    assert values(
        trailing.find_spike_episodes(costs), "first_date", "last_date", "cost"
    ) == [
        (date(2020, 7, 3), date(2020, 7, 9), 6),
        (date(2020, 7, 11), date(2020, 7, 11), 9),
    ]


def test_rolling_window_counts_order_once_until_it_expires(make_sources):
    rows = [item(external_order_id="A", do_cancelled=july(day)) for day in (1, 2, 7)]
    sources = make_sources(store_order_items=rows)
    params = ReportParams(as_of=date(2020, 7, 9), short_span=2, long_span=3)
    windows = shares.compute_rolling_distinct_share(
        cancelled_lines(sources.items), sources.headers, params
    )
    counts = [
        count
        for *_, count in values(windows, "span_days", "end_date", "cancelled_orders")
    ]
    assert counts[:10] == [0, 0, 1, 1, 1, 0, 0, 0, 1, 1]
    assert counts[10:] == [0, 0, 1, 1, 1, 1, 0, 0, 1, 1]


def test_packing_backlog_includes_orders_created_before_history_start(make_sources):
    headers = [
        header(do_created="2020-01-01"),
        header(do_packing=None),
        header(do_created=july(2)),
    ]
    backlog = shares.compute_packing_backlog(
        make_sources(store_orders=headers).headers, PINNED_PARAMS.on(date(2020, 7, 3))
    )
    assert [row[1:] for row in values(backlog, *backlog.columns)] == [
        (0, 0, 0, 1),
        (0, 0, 0, 1),
        (1, 1, 2, 0),
        (1, 0, 0, 0),
    ]


def test_top_orders_break_ties_by_id_and_report_share_of_weekly_total(make_sources):
    prices = {"b": 30, "a": 30, "B": 30, "c": 10}
    rows = [
        item(external_order_id=order, unit_price=price)
        for order, price in prices.items()
    ]
    sources = make_sources(store_order_items=rows)
    top_orders = orders.rank_top_orders(
        cancelled_lines(sources.items), sources.calendar, places=2
    )
    ranking = values(top_orders, "cost_rank", "external_order_id", "week_share")
    assert ranking == [(1, "B", 0.3), (2, "a", 0.3)]


@pytest.mark.parametrize("band", [1, 7, 1000])
def test_percentiles_are_independent_of_band_width(spark, band):
    df = spark.range(-99, 101).withColumn("key", lit(None).cast("int"))
    result = compute_exact_percentiles(
        df, ["key"], col("id"), {"low": 1, "mid": 50, "top": 100}, band
    )
    assert values(result, *result.columns) == [(None, 200, -98, 0, 100)]


def test_rows_differing_only_in_null_position_are_not_duplicates(make_sources):
    line = item(parent_shipment_id="0", modification_description=None)
    swapped = line | {"parent_shipment_id": None, "modification_description": "0"}
    sources = make_sources(store_order_items=[line, line, swapped])
    audit = quality.audit_sources(sources.items, sources.headers, sources.calendar)
    failed_rows = dict(values(audit, "check_name", "failed_rows"))
    assert (failed_rows["items_repeated_row"], failed_rows["items_repeated_key"]) == (
        1,
        2,
    )


def test_normalization_impact_reports_missed_and_reclassified_lines(make_sources):
    # The inconsistently formatted values are synthetic test data.
    rows = [
        item(),
        item(parent_shipment_id=" 00"),
        uncollected(ship_status="ITEMCANCELLED\t"),
    ]
    impact = sensitivity.compute_normalization_impact(
        make_sources(store_order_items=rows).items
    )
    assert values(impact, "reported_reason", "tidy_reason", "cost") == [
        (None, NOT_COLLECTED, 10),
        (HD_STORE, UPFRONT, 10),
    ]


def test_cohort_share_is_relative_to_total_ordered_value(make_sources):
    late_cancel_time = july(1) + timedelta(days=40)
    rows = [
        item(),
        item(do_cancelled=late_cancel_time),
        item(do_cancelled=None, unit_price=80),
    ]
    sources = make_sources(store_order_items=rows)
    result = periods.compute_cost_development(sources.items, sources.calendar)
    assert values(result, "week", "age_days", "cumulative_share") == [
        (1, 0, 0.1),
        (1, 40, 0.2),
    ]


def test_amount_bridge_decomposes_change_into_volume_share_and_value(spark, tmp_path):
    # From 1 of 4 orders at 10 each to 3 of 8 at 20 each, in the first week of two fiscal years.
    items = [item()] + [
        item(do_cancelled="2021-06-30", unit_price=20) for _ in range(3)
    ]
    headers = [
        header(do_packing=day) for day in ["2020-07-01"] * 4 + ["2021-06-30"] * 8
    ]
    folder = write_tables(tmp_path, store_order_items=items, store_orders=headers)
    [week] = weekly_amount_bridge(spark, folder).collect()
    assert (week.year, week.week, week.amount_ly, week.amount) == (2022, 1, 10, 60)
    assert (week.volume_effect, week.share_effect, week.value_effect) == (10, 10, 30)
