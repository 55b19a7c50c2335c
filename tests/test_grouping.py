"""Tests that the source audit aggregates in tasks of bounded size and still counts every row."""

import pytest

from orderlapse.operators.quality import audit_sources
from orderlapse.plans.sql import statement
from orderlapse.sources.tables import Sources
from tests.compare import assert_matches_sql
from tests.metrics import task_metrics
from tests.rows import header, item, write_tables


def assert_audit_matches_sql(spark, folder, rows_per_task):
    sources = Sources.in_folder(spark, folder)
    audit = audit_sources(
        sources.items, sources.headers, sources.calendar, rows_per_task
    )
    assert_matches_sql(audit, folder, statement("audit_source_tables"))


@pytest.mark.parametrize("hot_rows", [0, 3000])
def test_audit_task_size_is_bounded_for_large_tables_and_skewed_keys(
    spark, tmp_path, hot_rows
):
    hot_key = {"shipment_id": "hot", "external_order_id": "hot"}
    items = [item() for _ in range(12_000)] + [item(line_id=1, **hot_key)] * hot_rows
    items += [item(line_id=2, **hot_key, quantity=n % 50) for n in range(hot_rows)]
    headers = [header(shipment_id=line["shipment_id"]) for line in items[::3]]
    folder = write_tables(tmp_path, store_order_items=items, store_orders=headers)
    with task_metrics(spark) as tasks:
        assert_audit_matches_sql(spark, folder, rows_per_task=1000)
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < 3000


def test_audit_of_edge_cases_is_independent_of_task_size(spark, awkward_folder):
    assert_audit_matches_sql(spark, awkward_folder, rows_per_task=100)
