"""Tests for row numbering, the Feistel permutation and shard assignment."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, create_map, lit, spark_partition_id, when

from orderlapse.llm import queries
from orderlapse.llm.numbering import number_rows
from orderlapse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.compare import values
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    generate_text,
    read_table_rows,
)


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(-5, 2**40))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(size))
    )


def test_permutation_is_uncorrelated_and_needs_no_lookup_table():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (1, 2)
    )
    for a, b in [(indices, first), (first, second), (first[1:], first[:-1])]:
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03
    large_perm = FeistelPermutation(10**15)
    assert large_perm.backward(large_perm.forward([0, 10**15 - 1])).tolist() == [
        0,
        10**15 - 1,
    ]
    with pytest.raises(ValueError):
        large_perm.forward([10**15])


def test_number_rows_follows_sort_order_and_spreads_hot_key_across_partitions(
    spark, configure
):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    skewed_key = when(col("id") % 2 == 0, 7).when(col("id") % 50 != 1, col("id") % 13)
    df = spark.range(6000).withColumn("key", skewed_key)
    numbered = number_rows(df, [col("key"), -col("id")], "number")
    rows = numbered.rows.withColumn("task", spark_partition_id()).collect()
    rows.sort(key=lambda row: (-1 if row.key is None else row.key, -row.id))
    assert [row.number for row in rows] == list(range(numbered.count))
    assert max(Counter(row.task for row in rows).values()) < 1500
    assert "SinglePartition" not in get_executed_plan(numbered.rows)


def test_document_shards_query_assigns_balanced_shards_deterministically(
    spark, sample_folder
):
    rows = sorted(
        read_table_rows(sample_folder, "documents"), key=lambda row: row["doc_id"]
    )
    positions = FeistelPermutation(len(rows)).forward(np.arange(len(rows)))
    expected = [
        (
            row["doc_id"],
            len(data) + 1,
            zlib.crc32(data),
            "rows",
            pos % 16,
            pos // 16,
            None,
        )
        for row, pos in zip(rows, positions)
        for data in [row["text"].encode()]
    ]
    result = queries.document_shards(spark, sample_folder)
    assert values(result, *result.columns) == expected
    dtypes = [dtype for _, dtype in result.dtypes]
    assert dtypes == ["bigint", "bigint", "bigint", "string", "int", "bigint", "int"]


def test_edge_case_rows_get_unique_slots_independent_of_partitioning(spark):
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (1, "b"),
        (2, "c"),
        (2, "c"),
        (3, generate_text(1, 50_000)),
    ]
    colliding_cols = {
        "shard": lit("old"),
        "_range": lit(1),
        "a.b": create_map(lit(1), lit(2)),
    }
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        colliding_cols
    )
    first, second = (assign_shards(df.repartition(n), 3, seed=5) for n in (1, 5))
    columns = ("shard", "slot", "doc_id", "text", "_range")
    assert values(first, *columns) == values(second, *columns)
    assert values(first, "shard", "slot") == sorted((n % 3, n // 3) for n in range(7))
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_written_shards_are_sorted_by_slot(spark, output):
    write_shards(assign_shards(documents(spark, map(str, range(100))), 4), output)
    for shard in range(4):
        files = sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(25))
