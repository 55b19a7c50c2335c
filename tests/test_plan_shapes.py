"""Test the physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import explode, lit

from orderlapse.jobs.views import register_views
from orderlapse.operators.changes import apply_changes
from orderlapse.operators.classify import cancelled_lines
from orderlapse.operators.joins import broadcast_if_small
from orderlapse.operators.reroutes import (
    compute_cost_by_origin_store,
    trace_reroute_chains,
)
from orderlapse.operators.sensitivity import compute_deduplicated_cost
from orderlapse.plans import PINNED_PARAMS
from orderlapse.plans.catalog import get_named_queries
from orderlapse.reporting import REPORT_NAMES
from orderlapse.sources.tables import Sources
from tests.rows import add_rows, change, header, item

QUERIES = get_named_queries()

# Scan counts per query: (line table, header table).
EXPECTED_SCAN_COUNTS = {
    "cancelled_orders_main": (1, 0),
    "store_cancellation_ordershare": (1, 1),
    "upfront_cancellation_ordershare": (1, 1),
    "cancelled_amount_ordershare": (1, 1),
    "cancelled_orders_dim": (1, 0),
    "cancelled_orders_summary": (1, 1),
    "fiscal_rollup_by_reason": (1, 0),
    "rolling_distinct_ordershare": (1, 1),
    "upfront_threshold_sweep": (1, 0),
    "cancellation_development": (1, 0),
    "top_cancelled_orders": (1, 0),
    "audit_sample_by_reason": (1, 0),
    "time_to_cancel_percentiles": (1, 0),
    "store_reroute_flows": (0, 1),
    "daily_packing_backlog": (0, 1),
    "daily_cost_forecast": (1, 0),
    "audit_source_tables": (3, 3),
}


@pytest.fixture
def final_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_plan_has_expected_scan_counts_and_no_cross_joins_or_python_udfs(
    spark, sample_folder, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, sample_folder))
    scan_counts = plan.count("store_order_items.parquet"), plan.count(
        "store_orders.parquet"
    )
    assert scan_counts == EXPECTED_SCAN_COUNTS[name]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_upfront_report_pushes_down_filters_and_prunes_columns(
    spark, sample_folder, final_plan
):
    plan = final_plan(QUERIES["upfront_cancellation_ordershare"](spark, sample_folder))
    assert "EqualTo(str_id,9999)" in plan
    assert "LessThan(do_cancelled,2022-10-14T23:59:59)" in plan
    assert not re.search(
        "modification_description|ship_status|do_packing|line_id", plan
    )


def assert_rule_filters_pushed_down(plan, only_upfront=False):
    [pushed_filters] = re.findall(
        r"store_order_items\.parquet.*PushedFilters: (.*), ReadSchema", plan
    )
    assert (
        "LessThan(do_cancelled," in pushed_filters
        and "GreaterThan(do_created,2020-06-29" in pushed_filters
    )
    if only_upfront:
        assert "EqualTo(str_id,9999)" in pushed_filters
    else:
        assert "In(str_id, [9996,9999])" in pushed_filters
        assert "GreaterThan(do_cancelled,2020-06-29" in pushed_filters
        assert "GreaterThan(quantity_ready_to_collect,0)" in pushed_filters


@pytest.mark.parametrize("name", ["cancelled_lines", *REPORT_NAMES])
def test_classification_filter_is_fully_pushed_down(
    spark, sample_folder, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, sample_folder))
    assert_rule_filters_pushed_down(plan, only_upfront=name.startswith("upfront"))


def test_views_scan_lines_once_with_filter_pushdown(spark, sample_folder, final_plan):
    for view in register_views(Sources.in_folder(spark, sample_folder)):
        plan = final_plan(spark.table(view))
        assert_rule_filters_pushed_down(plan, only_upfront=view.startswith("upfront"))
        assert not re.search("line_id|loaded_at|Cartesian|NestedLoop", plan)


def test_calendar_is_auto_broadcast(spark, sample_folder, final_plan):
    plan = final_plan(QUERIES["fiscal_calendar_join"](spark, sample_folder))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("name", ["top_cancelled_orders", "audit_sample_by_reason"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_folder, final_plan, name
):
    assert re.search(
        r"WindowGroupLimit .*Partial", final_plan(QUERIES[name](spark, sample_folder))
    )


def test_broadcast_if_small_respects_row_limit(spark, final_plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast


SKEWED_JOINS = {
    "merge": lambda sources: apply_changes(sources.items, sources.changes),
    "merge of a long log": lambda sources: apply_changes(
        sources.items, sources.changes.withColumn("line_id", explode(lit([1, 2]))), 1
    ),
    "counted once": lambda sources: compute_deduplicated_cost(
        sources.items, PINNED_PARAMS
    ),
    "origin store": lambda sources: compute_cost_by_origin_store(
        cancelled_lines(sources.items, PINNED_PARAMS),
        trace_reroute_chains(sources.headers),
    ),
    "chains": lambda sources: trace_reroute_chains(sources.headers),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_aqe_splits_skewed_join_partitions(make_sources, final_plan, configure, name):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        }
    )
    sources = make_sources(
        order_item_changes=[change(1, "U", item())],
        store_orders=[header(shipment_id="hot")],
    )
    for _ in range(4):
        lines = [
            item(line_id=1, shipment_id="hot", parent_shipment_id="7")
            for _ in range(2000)
        ]
        add_rows(sources, "store_order_items", lines)
        add_rows(
            sources,
            "store_orders",
            [header(parent_shipment_id="hot") for _ in range(2000)],
        )
    assert "skew=true" in final_plan(SKEWED_JOINS[name](sources))
