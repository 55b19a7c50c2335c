"""Tests for the cancellation classification rules, using hand-built order lines."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from orderlapse.operators import classify
from orderlapse.params import DEFAULT_PARAMS, ReportParams
from orderlapse.reasons import CC_FREE, CC_STORE, HD_STORE, NOT_COLLECTED, UPFRONT
from orderlapse.sources.tables import Sources
from tests.compare import assert_same_frames, assert_same_rows, values
from tests.rows import item, uncollected

AUGUST_PARAMS = ReportParams(as_of=date(2020, 8, 1))

ITEM_AT_THRESHOLD = item(
    order_date="2020-07-01 10:00:59", do_created="2020-07-01 10:45:00"
)
# The inconsistently formatted values below are synthetic test data.
CASES = {
    "45 minute marks": (ITEM_AT_THRESHOLD, [HD_STORE]),
    "44 minutes": (
        item(do_created="2020-07-01 10:44:59", parent_shipment_id=None),
        [UPFRONT],
    ),
    "passed on": (item(parent_shipment_id="17"), [HD_STORE]),
    "parent 00": (item(parent_shipment_id="00"), [HD_STORE]),
    "no order time": (item(order_date=None), [HD_STORE]),
    "created before ordered": (item(do_created="2020-07-01 08:00:00"), [UPFRONT]),
    "padded store": (item(str_id="9999 "), []),
    "padded remark": (
        item(str_id="9996", modification_description=" Cancelled "),
        [CC_STORE],
    ),
    "no remark": (item(str_id="9996"), [CC_FREE]),
    "lower-case remark": (
        item(str_id="9996", modification_description="cancelled"),
        [CC_FREE],
    ),
    "tab in remark": (
        item(str_id="9996", modification_description="Cancelled\t"),
        [CC_FREE],
    ),
    "padded status": (uncollected(ship_status=" ItemCancelled "), [NOT_COLLECTED]),
    "nothing ready": (uncollected(quantity_ready_to_collect=0), []),
    "unknown ready": (uncollected(quantity_ready_to_collect=None), []),
    "two rules": (item(quantity_ready_to_collect=1), [NOT_COLLECTED, UPFRONT]),
    "created as history starts": (item(do_created="2020-06-29 00:00:00"), []),
    "cancelled before history": (item(do_cancelled="2020-01-01 10:00:00"), [UPFRONT]),
    "uncollected before history": (uncollected(do_cancelled="2020-06-29 00:00:00"), []),
    "uncollected, created long ago": (
        uncollected(do_created="2019-01-01"),
        [NOT_COLLECTED],
    ),
    "cancelled on the cutoff": (item(do_cancelled="2020-07-31 23:59:59"), []),
    "cancelled just before it": (
        item(do_cancelled="2020-07-31 23:59:58.999999"),
        [UPFRONT],
    ),
    "created on the cutoff": (item(do_created="2020-07-31 23:59:59"), []),
    "not cancelled": (item(do_cancelled=None), []),
}


@pytest.mark.parametrize("case", CASES)
def test_assigns_expected_reasons(make_sources, case):
    line, reasons = CASES[case]
    items = make_sources(store_order_items=[line]).items
    assert (
        values(classify.cancelled_lines(items, AUGUST_PARAMS), "return_reason")
        == reasons
    )


@pytest.mark.parametrize(
    "setting", [{"minute_mode": "elapsed"}, {"upfront_minutes": 46}]
)
def test_upfront_threshold_is_configurable(make_sources, setting):
    items = make_sources(store_order_items=[ITEM_AT_THRESHOLD]).items
    lines = classify.cancelled_lines(items, replace(AUGUST_PARAMS, **setting))
    assert values(lines, "return_reason") == [UPFRONT]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_minutes_and_dates_ignore_daylight_saving(make_sources, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    rows = [
        item(
            order_date=f"{day} 01:59:59",
            do_created=f"{day} 02:15",
            do_cancelled=f"{day} 23:30",
        )
        for day in ("2021-03-14", "2021-10-03")
    ]
    lines = classify.home_delivery_lines(make_sources(store_order_items=rows).items)
    assert values(lines, "cancelled_date", "minutes_to_create") == [
        (date(2021, 3, 14), 16),
        (date(2021, 10, 3), 16),
    ]


def test_cost_is_exact_at_max_price_and_quantity(make_sources):
    rows = [item(unit_price="9999999999.99", quantity=2**31 - 1), item(quantity=None)]
    lines = classify.cancelled_lines(
        make_sources(store_order_items=rows).items, AUGUST_PARAMS
    )
    assert values(lines, "cost") == [None, Decimal("21474836469978525163.53")]


def test_default_cutoff_includes_yesterday_and_excludes_today(spark, make_sources):
    today = datetime.combine(DEFAULT_PARAMS.pinned(spark).as_of, datetime.min.time())
    rows = [
        item(line_id=1, do_cancelled=today - timedelta(hours=1)),
        item(do_cancelled=today),
    ]
    lines = classify.cancelled_lines(make_sources(store_order_items=rows).items)
    assert values(lines, "line_id") == [1]


@pytest.mark.parametrize(
    "as_of", [date(2022, 2, 1), date(2022, 2, 2), date(2022, 10, 8)]
)
def test_reported_from_filter_matches_as_of_classification(
    spark, awkward_folder, as_of
):
    items = Sources.in_folder(spark, awkward_folder).items
    expected = classify.cancelled_lines(
        items, DEFAULT_PARAMS.on(as_of), keep=["external_order_id"]
    )
    actual = classify.classify_lines_with_reported_from(items).filter(
        col("reported_from") <= as_of
    )
    assert_same_frames(actual.select(expected.columns), expected)


def test_cancelled_lines_equal_union_of_rules_and_grow_monotonically(
    spark, awkward_folder
):
    items = Sources.in_folder(spark, awkward_folder).items
    params = DEFAULT_PARAMS.on(date(2022, 2, 1))
    lines = classify.cancelled_lines(items, params, keep=["line_id"])
    rules = (
        classify.home_delivery_lines,
        classify.click_collect_lines,
        classify.not_collected_lines,
    )
    expected = [
        row
        for rule in rules
        for row in rule(items, params).select(lines.columns).collect()
    ]
    assert_same_rows(lines.collect(), expected)

    next_day = classify.cancelled_lines(
        items, DEFAULT_PARAMS.on(date(2022, 2, 2)), keep=["line_id"]
    )
    assert lines.exceptAll(next_day).isEmpty() and next_day.count() > len(expected)


@pytest.mark.parametrize(
    "setting",
    [{"minute_mode": "nearest"}, {"long_span": 0}, {"click_collect_store": "9999"}],
)
def test_rejects_invalid_params(setting):
    with pytest.raises(ValueError):
        ReportParams(**setting)
