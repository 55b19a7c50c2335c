"""Tests for the pruned top-k inner product search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from orderlapse.llm import inner_products, queries
from orderlapse.llm.inner_products import quantize, top_inner_products
from tests.compare import values

COLUMNS = ("query_id", "rank", "vec_id", "score")
SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, vectors, k, skip_own_id):
    for query_id, query in query_vectors:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if not (skip_own_id and vec_id == query_id)
        )
        yield from (
            (query_id, n + 1, vec_id, -s) for n, (s, vec_id) in enumerate(scores[:k])
        )


def generate_skewed_vectors(num_vectors):
    """Generate vectors with widely varying norms, concentrated along a few directions."""
    rng = np.random.default_rng(1)
    base_vectors = (
        rng.normal(size=(num_vectors, 12))
        * 0.6 ** np.arange(12)
        @ rng.normal(size=(12, 12))
    )
    return (base_vectors * rng.lognormal(3, 1, (num_vectors, 1))).astype(int)


@pytest.mark.parametrize(
    "matrix",
    [
        generate_skewed_vectors(700),
        np.random.default_rng(2).integers(-1, 2, (700, 4)),
        np.random.default_rng(3).integers(0, 3, (700, 6)) + 500_000_000,
    ],
    ids=["uneven lengths", "ties and zeros", "beyond doubles"],
)
def test_search_matches_brute_force_across_blocks(spark, matrix):
    vectors = list(enumerate(matrix.tolist()))
    queries_df, candidates_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in (vectors[::5], vectors)
    )
    result = top_inner_products(
        queries_df, candidates_df, 5, skip_own_id=True, block_rows=64
    )
    assert values(result, *COLUMNS) == list(
        brute_force_top_k(vectors[::5], vectors, 5, True)
    )


def test_bounds_prune_most_pairs(monkeypatch):
    matrix = generate_skewed_vectors(3000)
    pair_counts = []
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    original_pair_scores = inner_products._pair_scores
    monkeypatch.setattr(
        inner_products,
        "_pair_scores",
        lambda *args: pair_counts.append(len(args[2])) or original_pair_scores(*args),
    )
    rows = pa.table(
        {"id": range(3000), "vector": matrix.tolist(), "floor": [-math.inf] * 3000}
    )
    rotation = inner_products._SvdRotation(np.linalg.svd(matrix.T @ matrix)[0], head=4)
    inner_products._TopKSearch(rotation, 5, False)._tile(rows[1000:1100], rows)
    assert sum(pair_counts) < 0.02 * 100 * 3000


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [2, 0]), (2, [1]), (3, []), (4, [-1, -1, 5])]
    rows = valid_rows + [
        (1, [2, 0]),
        (2, [9]),
        (5, None),
        (6, [1, None]),
        (None, [7, 7]),
    ]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"score": lit(1), "id": lit(2)}
    )
    query_vectors = [(1, [1, 1, 1, 1]), (9, [0])]
    result = top_inner_products(
        spark.createDataFrame(query_vectors, SCHEMA), df, 9, block_rows=2
    )
    assert values(result, *COLUMNS) == list(
        brute_force_top_k(query_vectors, valid_rows, 9, False)
    )
    assert top_inner_products(df, df.limit(0), 3).count() == 0
    assert top_inner_products(df.limit(0), df, 3).count() == 0


def test_rejects_vector_whose_scores_could_overflow(spark):
    df = spark.createDataFrame([(1, [2**40])], SCHEMA)
    with pytest.raises(Exception, match="vector 1 is too long"):
        top_inner_products(df, df, 1)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.001], [1.0, math.nan], [-math.inf], [None, 1.0], None, []]
    df = spark.createDataFrame([(row,) for row in rows], "x array<float>")
    actual = [row[0] for row in df.select(quantize(col("x"), 256)).collect()]
    assert actual == [[128, -1], None, None, None, None, []]


def test_nearest_embeddings_query_matches_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.statement("nearest_embeddings")).fetchall()
    result = queries.nearest_embeddings(spark, sample_folder)
    assert result.dtypes == list(zip(COLUMNS, ["bigint", "int", "bigint", "bigint"]))
    assert values(result, *COLUMNS) == sorted(expected)
