"""Tests that joins on large key sets are exact and avoid shuffling rows that cannot match."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from orderlapse.operators import joins
from orderlapse.operators.changes import apply_changes
from orderlapse.plans.sql import statement
from orderlapse.sources.tables import Sources
from tests.compare import assert_matches_sql, assert_same_frames, values
from tests.metrics import count_input_rows, count_shuffled_rows, task_metrics
from tests.rows import change, item


def test_merge_above_broadcast_limit_does_not_shuffle_unchanged_lines(
    spark, make_sources, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources = make_sources(
        store_order_items=[item(line_id=n) for n in range(2000)],
        order_item_changes=[
            change(n, "U", item(line_id=n, quantity=5)) for n in range(20)
        ],
    )
    with task_metrics(spark) as tasks:
        merged = apply_changes(sources.items, sources.changes, max_broadcast=10)
        assert values(merged, "quantity") == [1] * 1980 + [5] * 20
    assert count_shuffled_rows(tasks) < 200


def test_merge_above_broadcast_limit_matches_reference_sql(spark, awkward_folder):
    sources = Sources.in_folder(spark, awkward_folder)
    merged = apply_changes(sources.items, sources.changes, max_broadcast=1).drop(
        "loaded_at"
    )
    assert_matches_sql(merged, awkward_folder, statement("merge_order_item_changes"))


@pytest.mark.parametrize("block_bits", [1, 3, 19])
def test_anti_join_is_exact_despite_filter_false_positives(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(joins, "FILTER_BLOCK_BITS", block_bits)
    join_key = nullif(col("id") % 1500 - 700, lit(2))
    df = spark.range(2000).select(join_key.alias("key"), "id")
    keys = spark.range(0, 2000, 3).select(join_key.cast("int").alias("key"))
    unmatched = joins.anti_join_keys(df, keys, "key", max_broadcast=1)
    assert_same_frames(unmatched, df.join(keys, "key", "left_anti"))


def test_semi_join_scans_stored_keys_once(spark, make_sources):
    lines = make_sources(store_order_items=[item(line_id=n) for n in range(1000)]).items
    with task_metrics(spark) as tasks:
        matched = joins.semi_join_keys(
            lines, lines.filter("line_id % 2 = 0"), "line_id"
        )
        assert values(matched, "line_id") == list(range(0, 1000, 2))
    assert count_input_rows(tasks) == 2 * 1000 + 500


def test_semi_join_preserves_duplicates_and_ignores_null_keys(spark):
    df = spark.sql("SELECT * FROM VALUES (1), (1), (2), (3), (NULL) AS given(key)")
    keys = df.filter("key IS DISTINCT FROM 2")
    assert values(joins.semi_join_keys(df, keys, "key"), "key") == [1, 1, 3]
    for null_or_empty_keys in (df.filter("key IS NULL"), df.limit(0), df.exceptAll(df)):
        assert joins.semi_join_keys(df, null_or_empty_keys, "key") is None
