"""Compare named queries with their reference SQL on sample, edge-case and empty datasets."""

from pathlib import Path

import pytest

from orderlapse.plans.catalog import get_named_queries
from orderlapse.plans.sql import SQL_FILES, statement
from orderlapse.session import run_concurrently
from tests.compare import assert_matches_sql

QUERIES = get_named_queries()
STATEMENTS = {name: name for name in QUERIES if name in SQL_FILES} | {
    "stream_cancelled_lines": "cancelled_lines",
    "stream_main_report": "cancelled_orders_main",
    "stream_amount_ordershare": "cancelled_amount_ordershare",
    "stream_week_report": "cancelled_orders_summary",
    "stream_cost_from_changes": "corrected_daily_cost",
    "stream_cancelled_after_packing": "cancelled_after_packing",
    "stream_intraday_cost": "intraday_cost",
    "stream_store_cancellation_bursts": "cancellation_bursts",
}
EXPECTED_ROW_COUNTS = {
    "register_report_views": 62,
    "daily_cost_forecast": 140,
    "cancellation_level_shifts": 30,
}
RESULT_COLUMNS_TEXT = (
    Path(__file__).with_name("result_columns.txt").read_text(encoding="utf-8")
)
EXPECTED_COLUMNS = dict(
    line.split(": ") for line in RESULT_COLUMNS_TEXT.splitlines() if ": " in line
)


def run_named_query(name, spark, folder):
    result_df = QUERIES[name](spark, folder)
    if name in EXPECTED_COLUMNS:
        assert (
            ", ".join(f"{column} {dtype}" for column, dtype in result_df.dtypes)
            == EXPECTED_COLUMNS[name]
        )
    return result_df


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(
    spark, sample_folder, awkward_folder, empty_folder, name
):
    def assert_query_matches(folder):
        assert_matches_sql(
            run_named_query(name, spark, folder), folder, statement(STATEMENTS[name])
        )

    run_concurrently(
        spark, assert_query_matches, [sample_folder, awkward_folder, empty_folder]
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_sql_has_expected_row_count_on_empty_tables(
    spark, empty_folder, name
):
    assert len(
        run_named_query(name, spark, empty_folder).collect()
    ) == EXPECTED_ROW_COUNTS.get(name, 0)
