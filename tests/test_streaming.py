"""Test streaming jobs with out-of-order data, multiple micro-batches, failures and restarts."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark import SparkFiles

from orderlapse.plans import PINNED_PARAMS
from orderlapse.plans.sql import statement
from orderlapse.plans.streams import AFTER_CHANGES_PARAMS
from orderlapse.sources.schemas import CHANGES, HEADERS, ITEMS
from orderlapse.sources.tables import Sources
from orderlapse.streaming.base import STATE_STORE_CONF, UpsertJob
from orderlapse.streaming.corrections import CorrectedCostStream
from orderlapse.streaming.lines import CancelledAfterPackingStream, CancelledLinesStream
from orderlapse.streaming.monitors import (
    BUCKET_MINUTES,
    BurstStream,
    IntradayCostStream,
)
from orderlapse.streaming.reports import (
    AmountReportStream,
    MainReportStream,
    SummaryReportStream,
)
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, values
from tests.metrics import count_input_rows, count_shuffled_rows, task_metrics
from tests.rows import add_rows, change, header, item
from tests.stops import stopped_at, unreadable

STREAMED_TABLES = {
    CancelledLinesStream: [ITEMS],
    MainReportStream: [ITEMS],
    AmountReportStream: [ITEMS, HEADERS],
    SummaryReportStream: [HEADERS, ITEMS],
    CorrectedCostStream: [CHANGES],
    CancelledAfterPackingStream: [ITEMS, HEADERS],
    IntradayCostStream: [ITEMS],
    BurstStream: [ITEMS],
}


@pytest.mark.parametrize(
    "stream", STREAMED_TABLES, ids=lambda stream: stream.table_name
)
def test_stream_matches_reference_sql_on_ingested_rows(make_sources, output, stream):
    tables = generate_edge_case_tables()
    streamed_names = STREAMED_TABLES[stream]
    sources = make_sources(
        **{name: rows for name, rows in tables.items() if name not in streamed_names}
    )
    folder = Path(sources.places[ITEMS]).parent
    params = AFTER_CHANGES_PARAMS if stream is CorrectedCostStream else PINNED_PARAMS
    num_splits = 4 // len(streamed_names)
    batches = [
        (name, tables[name][n::num_splits])
        for n in range(num_splits)
        for name in streamed_names
    ]

    def ingest(*new_batches):
        for name, rows in new_batches:
            add_rows(sources, name, rows)
        return stream(sources, output, params, files_per_batch=1).catch_up()

    assert_matches_sql(ingest(*batches[:2]), folder, statement(stream.table_name))
    if issubclass(stream, UpsertJob):
        with stopped_at(stream.table_name):
            ingest(batches[2])
        with stopped_at(stream.table_name, finished=True):
            ingest()
    else:
        ingest(batches[2])
    assert_matches_sql(ingest(batches[3]), folder, statement(stream.table_name))


def test_salted_packing_join_matches_reference_sql(spark, awkward_folder, output):
    stream = CancelledAfterPackingStream(
        Sources.in_folder(spark, awkward_folder), output, salts=3
    )
    assert_matches_sql(stream.catch_up(), awkward_folder, statement(stream.table_name))


def test_packing_join_distributes_hot_key_across_tasks(make_sources, output):
    sources = make_sources(
        store_order_items=[item(shipment_id="hot") for _ in range(400)],
        store_orders=[header(shipment_id="hot")],
    )
    matches_df = CancelledAfterPackingStream(sources, output).catch_up()
    rows_per_task = values(matches_df.groupBy("_metadata.file_name").count(), "count")
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 350


def test_unmatched_packing_events_are_shuffled_once(spark, make_sources, output):
    sources = make_sources(
        store_order_items=[item(shipment_id=f"S{n}") for n in range(20)],
        store_orders=[header(shipment_id=f"S{n}") for n in range(2000)],
    )
    with task_metrics(spark) as tasks:
        matches_df = CancelledAfterPackingStream(sources, output).catch_up()
    assert matches_df.count() == 20
    assert 2000 < count_shuffled_rows(tasks) < 2500
    assert count_input_rows(tasks) == 2020


def test_buffered_packing_event_matches_once_despite_duplicates(make_sources, output):
    packing_event = header(shipment_id="S", str_id=None)
    line = item(line_id=1, shipment_id="S")
    sources = make_sources(
        store_order_items=[
            item(shipment_id=None),
            item(shipment_id="S", do_cancelled=None),
        ],
        store_orders=[
            packing_event,
            header(shipment_id=None),
            header(shipment_id="S", do_packing=None),
        ],
    )
    stream = CancelledAfterPackingStream(sources, output)
    assert stream.catch_up().isEmpty()
    for _ in range(2):
        add_rows(sources, ITEMS, [line, line, line | {"line_id": None}])
        assert values(stream.catch_up(), "line_id", "str_id") == [
            (None, None),
            (1, None),
        ]
        add_rows(sources, HEADERS, [packing_event])


def test_packing_join_time_bounds_are_inclusive_on_every_day_of_year(
    make_sources, output
):
    max_delay = CancelledAfterPackingStream.within
    epsilon = timedelta(microseconds=1)
    packing_times = {
        f"S{n}": datetime(2021, 1, 1, 2, 30, 59) + timedelta(n) for n in range(365)
    }
    sources = make_sources(
        store_orders=[
            header(shipment_id=shipment, do_packing=time)
            for shipment, time in packing_times.items()
        ],
        store_order_items=[
            item(shipment_id=shipment, do_cancelled=time + delay)
            for shipment, time in packing_times.items()
            for delay in (-epsilon, timedelta(0), max_delay, max_delay + epsilon)
        ],
    )
    matches_df = CancelledAfterPackingStream(sources, output).catch_up()
    assert (
        values(matches_df, "minutes_after_packing") == [0] * 365 + [28 * 24 * 60] * 365
    )


def test_state_stores_do_not_preallocate_disk_space(make_sources, output):
    def find_manifests():
        return set(
            Path(SparkFiles.getRootDirectory()).parent.glob("*/workingDir*/MANIFEST-*")
        )

    existing_manifests = find_manifests()
    sources = make_sources(store_order_items=[item()])
    query = CancelledAfterPackingStream(sources, output).start(every="1 second")
    try:
        query.processAllAvailable()
        allocated_bytes = [
            file.stat().st_blocks * 512
            for file in find_manifests() - existing_manifests
        ]
    finally:
        query.stop()
    assert allocated_bytes and max(allocated_bytes) < 2**20


def test_burst_batch_reads_only_affected_buckets_and_merges_across_boundary(
    make_sources, output
):
    bucket_boundary = datetime.min + timedelta(minutes=26_350 * BUCKET_MINUTES)

    def make_items_at(*minutes):
        return [
            item(do_cancelled=bucket_boundary + timedelta(minutes=m)) for m in minutes
        ]

    sources = make_sources(
        store_order_items=make_items_at(-5000, -4990, -50, -25, 35, 60)
    )
    stream = BurstStream(sources, output, min_lines=2)
    assert values(stream.catch_up(), "line_count") == [2, 2, 2]
    add_rows(sources, ITEMS, make_items_at(5))
    with unreadable(Path(output).glob("live/*/*/bucket=26349/*.parquet")):
        merged_df = stream.catch_up()
    assert values(merged_df, "line_count") == [2, 5]


def test_change_batch_reads_only_affected_ledger_buckets(make_sources, output):
    line = item(line_id=1)
    other_bucket_line = item(line_id=70_000)
    sources = make_sources(
        store_order_items=[line, other_bucket_line],
        order_item_changes=[change(1, "U", other_bucket_line)],
    )
    stream = CorrectedCostStream(sources, output, PINNED_PARAMS)
    stream.catch_up()
    add_rows(sources, CHANGES, [change(2, "U", line | {"quantity": 3})])
    with unreadable(Path(output).glob("live/*/*/bucket=1/*.parquet")):
        assert values(stream.catch_up(), "line_count", "cost") == [(2, 40)]


def test_late_row_merges_two_bursts(make_sources, output):
    def make_items_at(*minutes):
        return [
            item(do_cancelled=datetime(2020, 7, 1) + timedelta(minutes=m))
            for m in minutes
        ]

    sources = make_sources(store_order_items=make_items_at(0, 30, 90, 91, 121.001))
    stream = BurstStream(sources, output, min_lines=2)
    assert values(stream.catch_up(), "line_count") == [2, 2]
    add_rows(sources, ITEMS, make_items_at(60))
    assert values(stream.catch_up(), "line_count", "cost") == [(5, 50)]


@pytest.mark.parametrize("journal_batches", [1, 200])
def test_changes_retract_previous_amounts_unless_stale(
    make_sources, output, journal_batches
):
    line = item(line_id=1)
    sources = make_sources(store_order_items=[line, line])
    stream = CorrectedCostStream(
        sources, output, PINNED_PARAMS, journal_batches=journal_batches
    )
    for change_event, expected in [
        (change(2, "U", line | {"unit_price": None}), [(1, None)]),
        (change(4, "D", line), []),
        (change(3, "U", line), []),
        (change(5, "I", line | {"quantity": 3}), [(1, 30)]),
    ]:
        add_rows(sources, CHANGES, [change_event])
        assert values(stream.catch_up(), "line_count", "cost") == expected


def test_streams_from_catalog_table(spark, make_sources, output):
    make_sources(store_order_items=[item(line_id=7)]).items.write.saveAsTable(
        "arriving_lines"
    )
    stream = CancelledLinesStream(
        Sources(spark, {ITEMS: "table:arriving_lines"}), output
    )
    assert values(stream.catch_up(), "line_id") == [7]


def test_streams_from_partitioned_table(spark, make_sources, output, tmp_path):
    input_path = str(tmp_path / "loads")
    stream = CancelledLinesStream(Sources(spark, {ITEMS: input_path}), output)
    for hour in (13, 14):
        batch_df = make_sources(
            store_order_items=[item(loaded_at=datetime(2020, 7, 1, hour))]
        ).items
        batch_df.write.partitionBy("loaded_at", "str_id").parquet(
            input_path, mode="append"
        )
        stream.catch_up()
    assert values(stream.read(), "str_id", "cost") == [("9999", 10)] * 2


def test_running_stream_without_as_of_applies_no_date_cutoff(
    spark, make_sources, output
):
    sources = make_sources(
        store_order_items=[item(do_cancelled=datetime.now() + timedelta(1))]
    )
    stream = MainReportStream(sources, output)
    query = stream.start(every="1 second")
    try:
        query.processAllAvailable()
        [state_operator] = query.recentProgress[0].stateOperators
    finally:
        query.stop()
    assert values(stream.read(), "cost") == [10]
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)
