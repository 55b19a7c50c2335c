"""Tests for the corpus queries on empty tables and on rows that are null except for the ID."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlapse.llm import queries

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
# Expected leading columns per query when every table has one row with ID 0 and nulls elsewhere.
EXPECTED_ON_NULL_INPUT = {
    queries.near_duplicate_components: [(0, 0, 0)],
    queries.benchmark_leaks: [],
    queries.document_shards: [(0, 1, 0, "rows", 0, 0, None)],
    queries.nearest_embeddings: [],
    queries.repeated_passages: [(0, 0, 0, 0, hashlib.sha256(b"").hexdigest())],
    queries.url_verdicts: [(0, "", "", None, "allow", 0.5)],
    queries.source_mix: [(0, None, None, None, None, 1, 0)],
    queries.document_languages: [(0, False, "und", 0.0)],
    queries.page_texts: [(0, None, "")],
}


@pytest.mark.parametrize("rows", [0, 1])
@pytest.mark.parametrize(
    "query", EXPECTED_ON_NULL_INPUT, ids=lambda query: query.__name__
)
def test_query_handles_empty_tables_and_null_rows(
    spark, sample_folder, tmp_path, query, rows
):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_folder}/{name}.parquet")
        table = pa.Table.from_pylist([{schema.names[0]: 0}] * rows, schema)
        pq.write_table(table, tmp_path / f"{name}.parquet")
    actual = query(spark, str(tmp_path)).collect()
    expected = EXPECTED_ON_NULL_INPUT[query] * rows
    assert [
        row[: len(prefix)] for row, prefix in zip(actual, expected, strict=True)
    ] == expected
