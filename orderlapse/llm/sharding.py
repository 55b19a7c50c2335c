"""Deterministic shuffling into equal-sized shards using a Feistel permutation of row numbers.

The permutation needs no lookup table. Given the row count and the seed, a reader can compute any
row's position, or the row in any slot, without opening a shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from orderlapse.llm.arrays import mix64
from orderlapse.llm.frames import integer_divide
from orderlapse.llm.numbering import number_rows, row_hash

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of the integers 0 to ``size`` - 1.

    The network permutes the smallest domain with an even bit width that holds ``size`` values.
    Out-of-range results are permuted again until they are in range (cycle walking), which takes
    fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return mix64(mix64(np.arange(FEISTEL_ROUNDS, dtype=np.uint64)), self.seed)

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        shift = np.uint64(half_bits)
        mask = np.uint64(2**half_bits - 1)
        pending_idx = np.arange(len(values))
        while len(pending_idx):
            left = values[pending_idx] >> shift
            right = values[pending_idx] & mask
            for key in keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending_idx] = right << shift | left
            pending_idx = pending_idx[values[pending_idx] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ``position``, ``shard`` and ``slot`` columns to ``df``.

    Rows are numbered in order of the integer column ``key``, then permuted into positions. Position
    ``p`` maps to slot ``p // n_shards`` of shard ``p % n_shards``. Shard sizes therefore differ by
    at most one row, slots are contiguous, and the result is independent of input partitioning.

    Every row gets a unique slot, even if its text is null, empty or very long. Null keys sort
    first, ties are broken by row hash, and duplicate rows are interchangeable. Empty input returns
    no rows. Existing columns with the four output names are overwritten.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    numbered = number_rows(df, [col(key), row_hash(df)], "row_number")
    permutation = FeistelPermutation(numbered.count, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    position = col("position")
    return numbered.rows.withColumn("position", permute("row_number")).withColumns(
        {
            "shard": (position % n_shards).cast("int"),
            "slot": integer_divide(position, n_shards),
        }
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new path as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in filename order yields its rows
    in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
