"""Tests for the batch jobs: output, failure recovery and idempotency."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from orderlapse.functions.clock import timestamp_ntz_literal
from orderlapse.jobs import (
    backfill,
    export,
    history,
    ingest,
    merge,
    publish,
    refresh,
    restate,
    update,
)
from orderlapse.operators.classify import cancelled_lines
from orderlapse.operators.daily import daily_cost_by_reason
from orderlapse.operators.history import (
    changes_to_records,
    assign_line_versions,
    items_to_records,
)
from orderlapse.operators.reports import build_main_report
from orderlapse.plans import PINNED_PARAMS
from orderlapse.plans.sql import statement
from orderlapse.reporting import Reports
from orderlapse.sources.schemas import CHANGES, ITEMS, LANDING, SourceError
from orderlapse.sources.stored import PartitionedTable
from orderlapse.sources.tables import Sources
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_frames, values
from tests.metrics import count_shuffled_rows, task_metrics
from tests.rows import add_rows, calendar, change, item, landing
from tests.stops import stopped_at, unreadable


@pytest.fixture
def awkward(spark, awkward_folder):
    return Sources.in_folder(spark, awkward_folder)


def test_publish_fails_before_writing_on_duplicate_calendar_date(make_sources, output):
    sources = make_sources(dim_date=calendar() + calendar()[:1])
    with pytest.raises(SourceError, match="2020-06-29"):
        publish.publish_reports(sources, output, PINNED_PARAMS)
    assert not Path(output).exists()


def test_failed_publish_serves_previous_report_and_recovers_on_rerun(
    spark, make_sources, output
):
    sources = make_sources(store_order_items=[item()])
    spark.sql("CREATE DATABASE IF NOT EXISTS published")
    publish.publish_reports(sources, output, PINNED_PARAMS, database="published")
    add_rows(sources, ITEMS, [item()])

    with stopped_at("cancelled_orders_week"):
        publish.publish_reports(sources, output, PINNED_PARAMS, database="published")
    assert values(
        spark.table("published.cancelled_orders_week"), "cancellation_amout"
    ) == [10]
    assert values(publish.reconcile_published(spark, output), "balanced") == [False]

    publish.publish_reports(sources, output, PINNED_PARAMS, database="published")
    assert values(
        spark.table("published.cancelled_orders_week"), "cancellation_amout"
    ) == [20]
    assert values(publish.reconcile_published(spark, output), "balanced") == [True]


def test_ingest_writes_records_exactly_once_across_failures_and_reruns(
    make_sources, output
):
    # The invalid values in this record are synthetic test data.
    invalid_record = landing(landing_id=2, quantity=" two", str_id="")
    sources = make_sources(order_item_landing=[landing(landing_id=1), invalid_record])
    with stopped_at("quarantine"):
        ingest.ingest_landing(sources, output)
    add_rows(sources, LANDING, [landing(landing_id=3)])
    ingest.ingest_landing(sources, output)
    accepted, quarantine = ingest.ingest_landing(sources, output)

    assert values(accepted, "landing_id") == [1, 3]
    [record] = (row.asDict() for row in quarantine.collect())
    assert record.pop("faults") == [
        ("str_id", "missing", ""),
        ("quantity", "malformed", " two"),
    ]
    assert record == invalid_record


def test_merge_handles_overlapping_out_of_order_batches(
    make_sources, awkward_folder, output
):
    tables = generate_edge_case_tables()
    log = sorted(tables[CHANGES], key=lambda entry: entry["change_id"])
    older, newer = (
        make_sources(**tables | {CHANGES: batch}) for batch in (log[:1000], log[800:])
    )
    merge.merge_changes(newer, output)
    with stopped_at(ITEMS):
        merge.merge_changes(older, output)
    merge.merge_changes(older, output)
    merged = merge.merge_changes(older, output).drop("loaded_at")
    assert_matches_sql(merged, awkward_folder, statement("merge_order_item_changes"))


def test_rerun_without_new_data_writes_no_files(awkward, output):
    def run_and_list_files():
        merge.merge_changes(
            awkward, output, ingest.ingest_landing(awkward, output).accepted
        )
        history.update_history(awkward, output)
        return set(Path(output).rglob("*"))

    assert run_and_list_files() == run_and_list_files()


@pytest.mark.parametrize(
    ("job", "table", "quantities"),
    [
        (merge.merge_changes, ITEMS, [1, 5]),
        (history.update_history, "order_line_history", [1, 1, 5]),
    ],
)
def test_single_line_change_does_not_read_or_rewrite_other_buckets(
    make_sources, output, job, table, quantities
):
    sources = make_sources(store_order_items=[item(line_id=1), item(line_id=70_000)])
    job(sources, output)
    add_rows(sources, CHANGES, [change(1, "U", item(line_id=1, quantity=5))])
    unaffected_files = set(Path(output).glob(f"{table}/*/bucket=1/*.parquet"))
    with unreadable(unaffected_files):
        result = job(sources, output)
    assert set(Path(output).glob(f"{table}/*/bucket=1/*.parquet")) == unaffected_files
    assert values(result, "quantity") == quantities


@pytest.mark.parametrize("stretch_bits", [1, 16])
def test_version_validity_intervals_are_contiguous_and_monotonic(
    make_sources, stretch_bits
):
    def october(day):
        return datetime(2022, 10, day)

    line = item(line_id=1, loaded_at=october(1))
    log = [(1, "U", 2), (2, "D", 9), (2, "D", 9), (3, "I", 7), (8, "U", 12)]
    changes = [change(n, op, line) | {"changed_at": october(day)} for n, op, day in log]
    reloaded = line | {"loaded_at": october(3)}
    sources = make_sources(
        store_order_items=[line, reloaded], order_item_changes=changes
    )
    records = items_to_records(sources.items).union(changes_to_records(sources.changes))
    versions = assign_line_versions(records, stretch_bits)
    assert values(
        versions, "version", "change_id", "valid_from", "valid_to", "is_deleted"
    ) == [
        (0, None, october(1), october(3), False),
        (0, None, october(3), october(3), False),
        (1, 1, october(3), october(9), False),
        (2, 2, october(9), october(9), True),
        (3, 3, october(9), october(12), False),
        (4, 8, october(12), None, False),
    ]


def test_history_applies_late_arriving_changes_after_failure(
    make_sources, awkward_folder, output
):
    tables = generate_edge_case_tables()
    first, second = (
        make_sources(**tables | {CHANGES: tables[CHANGES][n::2]}) for n in (0, 1)
    )
    history.update_history(first, output)
    with stopped_at("order_line_history"):
        history.update_history(second, output)
    line_history = history.update_history(second, output)
    assert_matches_sql(line_history, awkward_folder, statement("order_line_history"))


def test_history_shuffles_unchanged_lines_only_for_bucketing(
    spark, make_sources, configure, output
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources = make_sources(
        store_order_items=[item(line_id=n) for n in range(2000)],
        order_item_changes=[change(n, "U", item(line_id=n)) for n in range(20)],
    )
    with task_metrics(spark) as tasks:
        line_history = history.update_history(sources, output)
    assert values(line_history, "version") == [0] * 2000 + [1] * 20
    assert count_shuffled_rows(tasks) < 2500


def test_update_handles_out_of_order_data_and_exposes_only_committed_runs(
    spark, make_sources, output
):
    def read_committed_amounts():
        main_report = update.read_committed_report(
            spark, output, "cancelled_orders_main"
        )
        weekly_report = update.read_committed_report(
            spark, output, "cancelled_orders_week"
        )
        return values(main_report, "cost") + values(weekly_report, "cancellation_amout")

    sources = make_sources(
        store_order_items=[item(line_id=1)],
        order_item_landing=[landing(line_id="2", unit_price="200")],
        order_item_changes=[change(1, "D", item(line_id=3))],
    )
    update.update_and_publish(sources, output, PINNED_PARAMS)
    assert read_committed_amounts() == [210, 210]

    deleted_line, new_line = (
        landing(line_id=str(n), unit_price=f"{n}000") for n in (3, 4)
    )
    add_rows(sources, LANDING, [deleted_line, new_line])
    add_rows(sources, CHANGES, [change(2, "U", item(line_id=2, unit_price="500"))])
    for table in (ITEMS, "cancelled_orders_week"):
        with stopped_at(table):
            update.update_and_publish(sources, output, PINNED_PARAMS)
        assert read_committed_amounts() == [210, 210]
    update.update_and_publish(sources, output, PINNED_PARAMS)
    assert read_committed_amounts() == [4510, 4510]


def test_update_validates_all_sources_before_writing(spark, make_sources, output):
    paths = make_sources(order_item_landing=[landing()]).places
    with pytest.raises(SourceError, match="store_orders"):
        update.update_and_publish(
            Sources(spark, paths | {"store_orders": paths[ITEMS]}), output
        )
    assert not Path(output).exists()


def test_refresh_rejects_merged_table_as_source(spark, make_sources, output):
    raw_sources = make_sources(store_order_items=[item()])
    merge.merge_changes(raw_sources, output)
    merged_sources = Sources(
        spark, raw_sources.places | {ITEMS: f"stored:{output}/{ITEMS}"}
    )
    with pytest.raises(SourceError, match="cannot take back"):
        refresh.refresh_main_report(merged_sources, output, PINNED_PARAMS)


def test_restate_drops_stale_weeks_and_quarantines_invalid_dates(
    spark, make_sources, output
):
    items = [item(do_cancelled="2020-07-01"), item(do_cancelled="2020-07-08")]
    days = calendar()
    moved = days[2] | {"accounting_week_number": 9}
    incomplete = days[9] | {"accounting_year": None}
    staging_rows = [moved, moved, incomplete]
    restate.restate_weeks(make_sources(store_order_items=items), output, PINNED_PARAMS)
    sources = make_sources(store_order_items=items, dim_date_staging=staging_rows)
    for _ in range(2):
        assert values(
            restate.restate_weeks(sources, output, PINNED_PARAMS), "week"
        ) == [2, 9]
    assert publish.read_report(spark, output, "dim_date").count() == len(days)
    quarantine = publish.read_report(spark, output, "calendar_quarantine")
    assert values(quarantine, "calendar_date", "faults") == [
        (date(2020, 7, 8), ["incomplete"])
    ]


def test_incremental_refresh_matches_full_rebuild_across_failures_and_reruns(
    awkward, output
):
    def assert_matches_rebuild(run_date, watermark):
        loaded_items = awkward.items.filter(
            col("loaded_at") < timestamp_ntz_literal(watermark)
        )
        costs = daily_cost_by_reason(
            cancelled_lines(loaded_items, PINNED_PARAMS.on(watermark))
        )
        refreshed = refresh.refresh_main_report(
            awkward, output, PINNED_PARAMS.on(run_date)
        )
        assert_same_frames(refreshed, build_main_report(costs, awkward.calendar))

    first = date(2022, 2, 1)
    second = date(2022, 10, 8)
    third = date(2022, 10, 15)
    assert_matches_rebuild(first, first)
    with stopped_at("cancelled_orders_main"):
        refresh.refresh_main_report(awkward, output, PINNED_PARAMS.on(third))
    assert_matches_rebuild(second, second)
    assert_matches_rebuild(second, second)
    assert_matches_rebuild(third, third)
    assert_matches_rebuild(first, third)


def test_late_arriving_row_changes_only_its_date_and_later_dates(
    spark, make_sources, output
):
    days = [date(2020, 7, day) for day in (1, 2, 3)]
    sources = make_sources(
        store_order_items=[item(do_cancelled=f"{day} 12:00") for day in days]
    )
    refresh.refresh_main_report(sources, output, PINNED_PARAMS.on(date(2020, 7, 5)))
    add_rows(sources, ITEMS, [item(do_cancelled="2020-07-02", loaded_at="2020-07-05")])
    refresh.refresh_main_report(sources, output, PINNED_PARAMS.on(date(2020, 7, 6)))
    changed = publish.read_report(spark, f"{output}/incremental", "changed_rows")
    assert values(changed, "cancelled_date", "cost", "moving_cost") == [
        (days[1], 20, 10),
        (days[2], 10, 15),
    ]


def test_refresh_prunes_already_processed_partitions(
    spark, make_sources, output, tmp_path
):
    raw_sources = make_sources(
        store_order_items=[item(), item(loaded_at="2020-07-09 06:00:00")]
    )
    raw_sources.items.write.partitionBy("loaded_at").parquet(str(tmp_path / "loads"))
    sources = Sources(spark, raw_sources.places | {ITEMS: str(tmp_path / "loads")})
    refresh.refresh_main_report(sources, output, PINNED_PARAMS.on(date(2020, 7, 5)))

    # Deliberately corrupt the first load so that the test fails if the refresh reads it.
    [first_load_file] = tmp_path.glob("loads/loaded_at=2020-07-01*/*.parquet")
    first_load_file.write_text("not parquet")
    report = refresh.refresh_main_report(
        sources, output, PINNED_PARAMS.on(date(2020, 7, 10))
    )
    assert values(report, "cost") == [20]


def test_backfill_skips_existing_snapshots_unless_rebuilding(make_sources, output):
    sources = make_sources(store_order_items=[item()])
    july = date(2020, 7, 1)
    august = date(2020, 8, 1)
    september = date(2020, 9, 1)

    def run_backfill(dates, **options):
        snapshots = backfill.backfill_snapshots(sources, output, dates, **options)
        return values(snapshots, "as_of", "cancelled_orders")

    assert run_backfill([july, august]) == [(august, 1)]
    add_rows(sources, ITEMS, [item(do_created="2020-06-30", do_cancelled="2020-06-30")])
    with stopped_at("weekly_snapshots"):
        run_backfill([september])
    assert run_backfill([july, august, september]) == [(august, 1), (september, 2)]
    assert run_backfill([july], rebuild=True) == [
        (july, 1),
        (august, 1),
        (september, 2),
    ]


def test_failed_backfill_keeps_committed_snapshots(make_sources, output):
    sources = make_sources(store_order_items=[item()])
    dates = [date(2020, 8, 1), date(2020, 9, 1)]
    with stopped_at("weekly_snapshots", finished=True):
        backfill.backfill_snapshots(sources, output, dates)
    assert (
        values(backfill.backfill_snapshots(sources, output, []), "as_of") == dates[:1]
    )


def test_snapshot_matches_weekly_report_for_its_as_of_date(awkward, output):
    as_of = date(2022, 2, 1)
    snapshots = backfill.backfill_snapshots(awkward, output, [as_of, date(2022, 9, 1)])
    expected = Reports(awkward, PINNED_PARAMS.on(as_of)).cancelled_orders_week()
    assert_same_frames(snapshots.filter(col("as_of") == as_of).drop("as_of"), expected)


def test_export_overwrites_only_requested_periods(make_sources, output):
    def run_export(days, price, periods=None):
        items = [item(do_cancelled=day, unit_price=price) for day in days]
        sources = make_sources(store_order_items=items)
        return values(
            export.export_lines(sources, output, PINNED_PARAMS, periods),
            "period",
            "cost",
        )

    days = ["2020-07-01", "2020-08-01", "2022-10-01"]
    assert run_export(days, 1) == [(None, 1), (1, 1), (2, 1)]
    assert len(list(Path(output).glob("cancelled_lines/*/year=*/period=*"))) == 3
    assert run_export(days, 2, [(2021, 2), (None, None)]) == [(None, 2), (1, 1), (2, 2)]
    assert run_export([], 3, [(2021, 1)]) == [(None, 2), (2, 2)]
    assert run_export(days[:1], 4) == [(1, 4)]


def test_single_period_export_pushes_down_date_filters(
    make_sources, output, monkeypatch, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    monkeypatch.setattr(
        PartitionedTable, "replace_partitions", lambda table, rows, also: rows.explain()
    )
    export.export_lines(make_sources(), output, PINNED_PARAMS, [(2021, 2)])
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(do_cancelled,2020-07-27T00:00)" in plan
    assert "LessThanOrEqual(do_cancelled,2020-08-23T23:59:59.999999)" in plan


def test_export_writes_lines_in_calendar_gaps_to_null_period(make_sources, output):
    sources = make_sources(
        store_order_items=[item()], dim_date=calendar()[:2] + calendar()[3:]
    )
    assert values(
        export.export_lines(sources, output, PINNED_PARAMS, [(None, None)]), "cost"
    ) == [10]


def test_export_compacts_each_small_period_into_one_file(make_sources, output):
    sources = make_sources()
    for _ in range(8):
        add_rows(
            sources,
            ITEMS,
            [item(do_cancelled=f"2020-0{month}-01") for month in (7, 8, 9)],
        )
    assert export.export_lines(sources, output, PINNED_PARAMS).count() == 24
    assert len(list(Path(output).rglob("*.parquet"))) == 3
