"""Test reading source tables and writing results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from orderlapse.plans.catalog import get_named_queries
from orderlapse.reporting import REPORT_NAMES
from orderlapse.sources.buckets import BucketedTable
from orderlapse.sources.schemas import CALENDAR, HEADERS, ITEMS, SourceError
from orderlapse.sources.scratch import materialize, passing_steps, get_scratch_root
from orderlapse.sources.stored import AppendOnlyTable, PartitionedTable, OverwriteTable
from orderlapse.sources.tables import Sources
from tests.compare import assert_same_frames, values
from tests.rows import item, write_tables


def inject_failure(df):
    return df.filter(when(col("id") < 7, True).otherwise(raise_error("stop")))


def test_reads_source_from_catalog(spark, make_sources):
    file_sources = make_sources(store_order_items=[item(line_id=5)])
    file_sources.items.withColumn("extra", lit(1)).createOrReplaceTempView(
        "lines_elsewhere"
    )
    mixed_sources = Sources(
        spark, {ITEMS: "table:lines_elsewhere", CALENDAR: file_sources.places[CALENDAR]}
    )
    mixed_sources.check(ITEMS, CALENDAR)
    assert mixed_sources.items.columns == file_sources.items.columns
    assert values(mixed_sources.items, "line_id") == [5]
    with pytest.raises(SourceError, match="no place"):
        mixed_sources.read(HEADERS)


def test_schema_check_reports_missing_and_mistyped_columns(spark, make_sources, output):
    items = make_sources().items
    items.drop("str_id").withColumn("quantity", lit("1")).write.parquet(output)
    with pytest.raises(
        SourceError, match="str_id .* missing; quantity should be int but is str"
    ):
        Sources(spark, {ITEMS: output}).check(ITEMS)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in get_named_queries()
        if name in REPORT_NAMES or name.startswith("stream_")
    ],
)
def test_reports_and_streams_raise_on_missing_column(spark, tmp_path, name):
    write_tables(tmp_path, store_order_items=[item(parent_shipment_id="passed on")])
    [file] = tmp_path.glob(f"{ITEMS}.parquet/*")
    pq.write_table(pq.read_table(file).drop_columns("parent_shipment_id"), file)
    with pytest.raises(SourceError, match="parent_shipment_id .* missing"):
        get_named_queries()[name](spark, str(tmp_path))


def test_empty_folder_reads_as_empty_table_or_stream(spark, tmp_path):
    sources = Sources(spark, {ITEMS: str(tmp_path)})
    assert sources.items.count() == 0
    assert sources.stream(ITEMS).isStreaming


def test_schema_check_accepts_table_partitioned_by_load_time(
    spark, make_sources, output
):
    items = make_sources(store_order_items=[item()]).items
    items.write.partitionBy("loaded_at", "str_id").parquet(output)
    partitioned_sources = Sources(spark, {ITEMS: output})
    partitioned_sources.check(ITEMS)
    assert_same_frames(partitioned_sources.items, items)


def test_failed_overwrite_preserves_previous_version(spark, output):
    OverwriteTable(spark, output).replace(spark.range(2))
    with pytest.raises(Exception, match="stop"):
        OverwriteTable(spark, output).replace(inject_failure(spark.range(10)))
    assert values(OverwriteTable(spark, output).read(), "id") == [0, 1]
    OverwriteTable(spark, output).replace(spark.range(5, 6))
    assert values(OverwriteTable(spark, output).read(), "id") == [5]


def test_unwritten_table_reads_as_empty_only_with_known_schema(spark, output):
    assert OverwriteTable(spark, output, "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        OverwriteTable(spark, output).read()


def test_cleanup_removes_only_old_versions_written_by_same_instance(spark, output):
    OverwriteTable(spark, output).replace(spark.range(1))
    table = OverwriteTable(spark, output)
    for _ in range(3):
        table.replace(spark.range(1))
    table.discard_own_versions(before=3)
    assert list(table.versions()) == [0, 3]


def test_append_is_idempotent_per_version(spark, output):
    table = AppendOnlyTable(spark, output)
    for version, start in ((0, 0), (1, 1), (1, 1)):
        table.append(spark.range(start, start + 1), version)
    assert values(table.read(), "id") == [0, 1]
    assert values(table.read(before=1), "id") == [0]


def test_partitions_are_overwritten_or_cleared_independently(spark, output):
    def make_df(*rows):
        return spark.createDataFrame(rows, "part int, value string")

    table = PartitionedTable(spark, output, ["part"])
    table.replace_partitions(make_df((1, "old"), (2, "old"), (3, "old"), (None, "old")))
    table.replace_partitions(make_df((2, "new")), also=[table.partition_name(3)])
    assert values(table.read(), "part", "value") == [
        (None, "old"),
        (1, "old"),
        (2, "new"),
    ]


def test_version_cleanup_retains_buckets_until_overwritten(spark, output):
    table = BucketedTable(spark, output, col("id") % 3, spark.range(0).schema)
    table.write(spark.range(3))
    for start in (4, 7):
        table.write(spark.range(start, start + 1), buckets=[1, 2])
    table.discard_own_versions(before=3)
    assert list(table.versions()) == [0, 2]
    assert values(table.read(), "id") == [0, 7]
    assert values(table.read([1, 2], before=1), "id") == [1, 2]


def test_materialize_writes_to_shared_scratch_directory(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert str(Path(get_scratch_root(spark).removeprefix("file:"))) in file


def test_intermediate_cleanup_keeps_only_last_materialized_result(spark):
    def files_exist(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    input_df = materialize(spark.range(3))
    with passing_steps():
        with passing_steps():
            first_df = materialize(input_df)
            second_df = materialize(first_df)
        assert (files_exist(first_df), files_exist(second_df)) == (False, True)
        last_df = materialize(second_df)
    assert [files_exist(df) for df in (input_df, second_df, last_df)] == [
        True,
        False,
        True,
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
