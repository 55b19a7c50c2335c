"""Tests comparing sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from statistics import mean

import pytest

from orderlapse.operators.classify import cancelled_lines
from orderlapse.operators.orders import sample_orders_for_audit
from orderlapse.plans import PINNED_PARAMS, estimates, orders
from orderlapse.sources.tables import Sources
from tests.compare import assert_same_frames, fetch_sql_rows, values
from tests.rows import add_file, header, item, uncollected, write_tables


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory):
    """Write one day of orders, too many for exact sketches, with hot IDs straddling a threshold."""
    folder = tmp_path_factory.mktemp("crowded")
    order_ids = ["in"] * 200 + ["out"] * 99 + [""] * 20_000
    order_ids += [f"W{n}" for n in range(100_000 - len(order_ids))]
    write_tables(folder, store_orders=[header() for _ in range(40_000)])
    lines = [
        item(external_order_id=order_id, quantity=n)
        for n, order_id in enumerate(order_ids)
    ]
    for part in range(4):
        add_file(
            folder / "store_order_items.parquet", "store_order_items", lines[part::4]
        )
    return str(folder)


@pytest.fixture(params=["large_folder", "awkward_folder", "crowded_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(pairs):
    assert all(
        approx >= 1 and abs(approx - exact) <= max(0.1 * exact, 3)
        for approx, exact in pairs
    )
    assert (
        mean(abs(approx - exact) <= max(0.04 * exact, 1) for approx, exact in pairs)
        >= 0.95
    )


def test_approx_daily_shares_are_within_tolerance(spark, folder):
    sql = """
        SELECT cancelled_date, if(return_reason LIKE 'Upfront%', 'upfront', 'store') AS side,
               sum(cost), count(DISTINCT external_order_id),
               any_value(if(return_reason LIKE 'Upfront%', created_orders, packed_orders))
        FROM {{reported_lines}}
        LEFT JOIN {{daily_created_orders}} ON created_date = cancelled_date
        LEFT JOIN {{daily_packed_orders}} ON packing_date = cancelled_date
        GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(folder, sql)}
    rows = estimates.approx_daily_ordershare(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(exact.keys())
    pairs = []
    for row in rows:
        amount, cancelled, base = exact[row[:2]]
        assert row.amount == amount
        assert (row.base_orders is None) == (base is None)
        assert row.ordershare == (base and row.cancelled_orders / row.base_orders)
        pairs += [(row.cancelled_orders, cancelled)] + [(row.base_orders, base)] * bool(
            base
        )
    assert_estimates_within_tolerance(pairs)


def test_approx_orders_by_fiscal_level_are_within_tolerance(spark, folder):
    sql = """
        SELECT ['week', 'period', 'year', 'total'][1 + bit_count(grouping(year, period, week))],
               year, period, week, count(DISTINCT cancelled_date), count(DISTINCT external_order_id)
        FROM {{fiscal_lines}}
        GROUP BY ROLLUP (year, period, week)"""
    exact = {row[:5]: row[5] for row in fetch_sql_rows(folder, sql)}
    rows = estimates.approx_orders_by_fiscal_level(spark, folder).collect()
    assert Counter(row[:5] for row in rows) == Counter(exact.keys())
    assert_estimates_within_tolerance(
        [(row.cancelled_orders, exact[row[:5]]) for row in rows]
    )


def test_cost_quantiles_are_within_rank_tolerance(spark, folder):
    sql = """
        SELECT year, return_reason, list(cost ORDER BY cost)
        FROM {{fiscal_lines}} WHERE cost IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in fetch_sql_rows(folder, sql)}
    rows = estimates.approx_line_cost_quantiles(spark, folder).collect()
    keys = [(*group, pct) for group in exact for pct in (25, 50, 75, 90, 99)]
    assert Counter(row[:3] for row in rows) == Counter(keys)
    for row in rows:
        costs = exact[row[:2]]
        lower = bisect_left(costs, row.cost)
        upper = bisect_right(costs, row.cost)
        target = len(costs) * row.pct / 100
        tolerance = len(costs) / 1000 + 1
        assert row.line_count == len(costs)
        assert (
            lower < upper
            and lower <= target + tolerance
            and upper >= target - tolerance
        )


def test_cost_quantiles_preserve_decimal_precision(spark, tmp_path):
    outlier = item(unit_price="9999999999.99", quantity=1234567)
    # These costs differ by cents, and several of them round to the same double.
    near_ties = [
        uncollected(unit_price=Decimal(2 * 10**9 + n) / 100, quantity=2 * 10**9 - n)
        for n in range(40)
    ]
    folder = write_tables(tmp_path, store_order_items=[outlier, *near_ties])
    actual = values(
        estimates.approx_line_cost_quantiles(spark, folder), "line_count", "pct", "cost"
    )
    costs = sorted(line["unit_price"] * line["quantity"] for line in near_ties)
    assert {cost for _, _, cost in actual[:5]} == {Decimal("12345669999987654.33")}
    assert [cost for _, _, cost in actual[5:]] == [
        costs[rank - 1] for rank in (10, 20, 30, 36, 40)
    ]


def test_frequent_orders_are_within_error_bounds(spark, folder):
    sql = """
        SELECT return_reason, external_order_id,
               count(*), sum(count(*)) OVER (PARTITION BY return_reason)
        FROM {{reported_lines}} GROUP BY 1, 2"""
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(folder, sql)}
    rows = estimates.frequent_cancelled_orders(spark, folder).collect()
    actual_keys = {row[:2] for row in rows}
    assert len(actual_keys) == len(rows)
    assert actual_keys >= {
        key for key, (count, total) in exact.items() if count * 500 >= total
    }
    for row in rows:
        count, total = exact[row[:2]]
        assert row.reason_lines == total
        assert count * 1000 >= total and abs(row.line_count - count) * 1000 <= total


def test_audit_sample_has_expected_size_and_is_unbiased(spark, folder):
    sql = """
        SELECT year, period, return_reason, external_order_id, sum(cost),
               count(*) OVER stratum, rank() OVER (stratum ORDER BY external_order_id)
        FROM {{fiscal_lines}}
        GROUP BY 1, 2, 3, 4
        WINDOW stratum AS (PARTITION BY year, period, return_reason)"""
    ranks = {row[:6]: row[6] for row in fetch_sql_rows(folder, sql)}
    rows = orders.audit_sample_by_reason(spark, folder).collect()
    assert len(set(rows)) == len(rows)
    assert Counter(row[:3] for row in rows) == {
        key[:3]: min(key[5], 20) for key in ranks
    }
    mean_relative_rank = mean(
        (ranks[tuple(row)] - 0.5) / row.stratum_orders for row in rows
    )
    assert abs(mean_relative_rank - 0.5) <= 1.5 / len(rows) ** 0.5


def test_audit_sample_depends_on_seed_but_not_row_order(spark, sample_folder):
    sources = Sources.in_folder(spark, sample_folder)
    lines = cancelled_lines(sources.items, PINNED_PARAMS)
    sample = sample_orders_for_audit(lines, sources.calendar)
    assert_same_frames(
        sample_orders_for_audit(lines.repartition(7), sources.calendar), sample
    )
    assert set(
        sample_orders_for_audit(lines, sources.calendar, seed=1).collect()
    ) != set(sample.collect())
