"""Exact top-k maximum inner product search with norm-based and SVD-based pruning.

Vectors are scanned in descending norm order, so a query terminates once the product of the norms
falls below its k-th best score. Vectors are also rotated into their SVD basis, which preserves
inner products and concentrates them in the leading dimensions. The partial inner product over
those dimensions, plus the product of the residual norms (Cauchy-Schwarz), is an upper bound on the
score. Only pairs whose bound reaches the k-th best are scored. See Li et al., "FEXIPRO" (2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from orderlapse.llm.arrays import to_padded_matrix, positions_in_runs
from orderlapse.llm.frames import integer_divide, settle
from orderlapse.llm.numbering import number_rows
from orderlapse.sources.scratch import passing_steps

BLOCK_ROWS = 4096
STEP_ROWS = 256
HEAD_ENERGY = 0.8
# Bounds are relaxed by this fraction of the maximum possible score, well above any rounding error.
BOUND_TOLERANCE = 1e-9
MAX_SQUARED_LENGTH = 2.0**62


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` inner products as query_id, rank (1-based), vec_id and score.

    Both inputs have an integer vec_id and an integer array ``vector`` (see :func:`quantize`), so
    scores are exact. Ties go to the smaller vec_id. With ``skip_own_id``, the vector with the
    query's own id is excluded. A query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, vector or component are dropped, and vectors with fewer dimensions are
    zero-padded. A norm large enough to overflow a 64-bit score raises an error. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored,
    and an empty input returns no rows.

    Each task holds one block of queries and one block of vectors, of about ``block_rows`` rows
    each. All queries first search the block with the largest norms to establish a score threshold.
    Each query is then sent only to blocks whose norms are large enough to reach its threshold.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with passing_steps():
        return settle(_search_blocks(queries, vectors, k, skip_own_id, block_rows))


def _search_blocks(
    queries: DataFrame, vectors: DataFrame, k: int, skip_own_id: bool, block_rows: int
) -> DataFrame:
    ranked = number_rows(
        settle(_filter_valid_vectors(vectors)), [-col("squared"), col("id")], "place"
    )
    vector_blocks_df = settle(
        ranked.rows.withColumn("block", integer_divide(col("place"), block_rows))
    )
    valid_queries_df = settle(_filter_valid_vectors(queries))
    num_batches = math.ceil(max(valid_queries_df.count(), 1) / block_rows)
    search = _TopKSearch(_fit_svd_rotation(vector_blocks_df), k, skip_own_id)

    valid_queries_df = valid_queries_df.withColumn(
        "batch", pmod(xxhash64("id"), lit(num_batches))
    )
    replicated_vectors_df = vector_blocks_df.withColumn(
        "batch", _explode_range(num_batches)
    )
    initial_queries_df = valid_queries_df.withColumns(
        {"block": lit(0).cast("long"), "floor": lit(-math.inf)}
    )
    initial_top_k_df = settle(
        _select_top_k(
            search.tiles(
                initial_queries_df, replicated_vectors_df.filter(col("block") == 0)
            ),
            k,
        )
    )

    thresholds_df = initial_top_k_df.filter(col("rank") == k).select(
        col("query_id").alias("id"), "score"
    )
    max_squared_norms_df = (
        vector_blocks_df.filter(col("block") > 0)
        .groupBy("block")
        .agg(F.max("squared").alias("most"))
    )
    remaining_queries_df = (
        valid_queries_df.join(thresholds_df, "id", "left")
        .withColumn("floor", coalesce(col("score").cast("double"), lit(-math.inf)))
        .withColumn(
            "block", _explode_range(math.ceil(max(ranked.count, 1) / block_rows))
        )
        .join(max_squared_norms_df, "block")
        .filter(sqrt("squared") * sqrt("most") * (1 + BOUND_TOLERANCE) >= col("floor"))
    )
    remaining_scores_df = search.tiles(
        remaining_queries_df, replicated_vectors_df.filter(col("block") > 0)
    )
    return _select_top_k(
        initial_top_k_df.drop("rank").unionByName(remaining_scores_df), k
    )


class _SvdRotation(NamedTuple):
    """Right singular vectors as columns, ordered by descending singular value.

    ``head`` is the number of leading dimensions used in the partial inner product.
    """

    basis: np.ndarray
    head: int


class _RotatedVectors(NamedTuple):
    """Vectors, their norms, and sketches (``outlines``) whose inner products upper-bound scores."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    outlines: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, rotation: _SvdRotation) -> _RotatedVectors:
        dim = len(rotation.basis)
        matrix = to_padded_matrix(pc.list_slice(table["vector"], 0, dim), dim)
        rotated = matrix @ rotation.basis
        norms = np.linalg.norm(rotated, axis=1)
        residual_norms = np.linalg.norm(rotated[:, rotation.head :], axis=1)
        sketches = np.column_stack(
            [rotated[:, : rotation.head], residual_norms, norms * BOUND_TOLERANCE**0.5]
        )
        return cls(table["id"].to_numpy(), matrix, norms, sketches)


class _TopKSearch(NamedTuple):
    rotation: _SvdRotation
    k: int
    skip_own_id: bool

    def tiles(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return each query's top-k scores per assigned block that meet its ``floor`` threshold."""

        def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            results = np.zeros((3, 0), np.int64)
            if len(query_table) and len(vector_table):
                results = self._tile(query_table, vector_table.sort_by("place"))
            return pa.table(list(results), names=["query_id", "vec_id", "score"])

        group_keys = ("batch", "block")
        grouped_queries = queries.select(*group_keys, "id", "vector", "floor").groupBy(
            *group_keys
        )
        grouped_vectors = vectors.select(*group_keys, "id", "vector", "place").groupBy(
            *group_keys
        )
        schema = "query_id long, vec_id long, score long"
        return grouped_queries.cogroup(grouped_vectors).applyInArrow(
            search_tile, schema
        )

    def _tile(self, query_table: pa.Table, vector_table: pa.Table) -> np.ndarray:
        queries = _RotatedVectors.of(query_table, self.rotation)
        vectors = _RotatedVectors.of(vector_table, self.rotation)
        thresholds = query_table["floor"].to_numpy().copy()
        top_k = np.zeros((3, 0), np.int64)
        start = 0
        while start < len(vector_table):
            # Start with small steps, because nothing is pruned until the thresholds increase.
            stop = start + min(start + self.k + 1, STEP_ROWS)
            active_indices = np.flatnonzero(
                queries.lengths * vectors.lengths[start] * (1 + BOUND_TOLERANCE)
                >= thresholds
            )
            if not len(active_indices):
                break
            upper_bounds = (
                queries.outlines[active_indices] @ vectors.outlines[start:stop].T
            )
            query_indices, vector_indices = np.nonzero(
                upper_bounds >= thresholds[active_indices, None]
            )
            query_indices = active_indices[query_indices]
            vector_indices = vector_indices + start
            scores = _pair_scores(
                queries.exact, vectors.exact, query_indices, vector_indices
            )
            keep_mask = scores >= thresholds[query_indices]
            if self.skip_own_id:
                keep_mask &= queries.ids[query_indices] != vectors.ids[vector_indices]
            top_k = np.hstack(
                [
                    top_k,
                    np.stack([query_indices, vectors.ids[vector_indices], scores])[
                        :, keep_mask
                    ],
                ]
            )

            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = positions_in_runs(np.bincount(top_k[0])) + 1
            thresholds[top_k[0, ranks == self.k]] = top_k[2, ranks == self.k]
            top_k, start = top_k[:, ranks <= self.k], stop
        return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _pair_scores(
    queries: np.ndarray, vectors: np.ndarray, query: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query), np.int64)
    for start in range(0, len(query), BLOCK_ROWS):
        pair_slice = slice(start, start + BLOCK_ROWS)
        scores[pair_slice] = np.einsum(
            "ij,ij->i", queries[query[pair_slice]], vectors[vector[pair_slice]]
        )
    return scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return valid rows, deduplicated by id, as id, vector and ``squared`` norm."""
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    deduplicated_df = (
        df.filter(is_valid)
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min(col("vector").cast("array<long>")).alias("vector"))
    )
    approx_squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    exact_squared_norm = aggregate(
        "vector", lit(0).cast("long"), lambda acc, x: acc + x * x
    )
    overflow_error = raise_error(
        format_string("vector %d is too long for 64-bit scores", "id")
    )
    return deduplicated_df.withColumn(
        "squared",
        when(approx_squared_norm < MAX_SQUARED_LENGTH, exact_squared_norm).otherwise(
            overflow_error
        ),
    )


def _fit_svd_rotation(vectors: DataFrame) -> _SvdRotation:
    """Compute the singular vectors from the Gram matrix, summed element-wise across partitions."""
    dim = vectors.agg(F.max(size("vector"))).first()[0] or 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            matrix = to_padded_matrix(batch["vector"], dim).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams_df = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    gram_entries = partial_grams_df.groupBy("cell").sum("value").toArrow()
    gram = np.zeros(dim * dim)
    gram[gram_entries[0].to_numpy()] = gram_entries[1].to_numpy()
    basis, energy, _ = np.linalg.svd(gram.reshape(dim, dim))
    return _SvdRotation(
        basis, int(np.searchsorted(energy.cumsum(), HEAD_ENERGY * energy.sum())) + 1
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def _select_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(col("score").desc(), "vec_id")
    ranked_df = scores_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)
