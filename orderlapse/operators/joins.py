"""Join helpers for null keys, skewed keys and inputs of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from orderlapse.sources.scratch import materialize

# For rows of one or two short columns, this keeps the hash table to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
# The Bloom filter has at most 2**19 blocks of four 64-bit words, regardless of the key count.
FILTER_BLOCK_BITS = 19
BLOOM_FILTER_WORDS = 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, e.g. for dates missing from the fiscal calendar."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, count: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most ``max_rows`` rows to avoid a shuffle.

    Pass ``count`` if the row count is already known to avoid an extra scan.
    """
    if count is None:
        count = df.count()
    return df.hint("broadcast") if count <= max_rows else df


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely is not.

    A broadcast Bloom filter avoids shuffling ``df``, and only the candidates need an exact join.
    The false positive rate is about 1% at 12 million distinct keys and rises beyond that, which
    affects performance but not correctness.
    """
    block, bits = _bloom_filter_position(col(key).try_cast(df.schema[key].dataType))
    one = lit(1).cast("long")
    words = [
        bit_or(call_function("shiftleft", one, bit)).alias(w) for w, bit in bits.items()
    ]
    bloom_filter = (
        keys_df.groupBy(block.alias("filter_block")).agg(*words).hint("broadcast")
    )
    conditions = [
        block == col("filter_block"),
        *(bit_get(w, bit) == 1 for w, bit in bits.items()),
    ]
    return df.join(bloom_filter, conditions, "left_semi"), df.join(
        bloom_filter, conditions, "left_anti"
    )


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``keys_df``.

    With up to ``max_broadcast`` keys, no rows are shuffled; above that, only possible matches are.
    A value of 0 disables broadcasting, including the Bloom filter, so all rows are shuffled.
    """
    keys_df = keys_df.select(key)
    if not max_broadcast:
        return df.join(keys_df, key, "left_anti")
    if keys_df.count() <= max_broadcast:
        return df.join(keys_df.hint("broadcast"), key, "left_anti")
    candidates, unmatched = split_by_bloom_filter(df, keys_df, key)
    return candidates.join(keys_df, key, "left_anti").unionByName(unmatched)


def find_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame | None:
    """Return the rows of ``df`` whose ``key`` is not in ``existing_df``, or None if there are none.

    Only keys are compared, so other columns are shuffled only if the new keys are too many to broadcast.
    """
    return semi_join_keys(df, df.select(key).join(existing_df, key, "left_anti"), key)


def semi_join_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame | None:
    """Return the rows of ``df`` whose ``key`` is in ``keys_df``, or None if there are no keys.

    The key range is pushed down to the scan, which skips old files when keys increase over time.
    The range and count are observed while materializing the keys, so only the join reads them back.
    """
    observation = Observation()
    metrics = (
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
        F.count("*").alias("count"),
    )
    keys_df = materialize(keys_df.select(key).observe(observation, *metrics))
    key_stats = observation.get
    if key_stats["lowest"] is None:
        return None
    in_range = df.filter(col(key).between(key_stats["lowest"], key_stats["highest"]))
    keys_df = broadcast_if_small(keys_df, count=key_stats["count"])
    return in_range.join(keys_df, key, "left_semi").select(*df.columns)


def _bloom_filter_position(key: Column) -> tuple[Column, dict[str, Column]]:
    """Return a key's Bloom filter block index and its bit position in each word of that block."""
    key_hash = xxhash64(key)
    bits = {
        f"filter_word_{n}": shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BLOOM_FILTER_WORDS)
    }
    return shiftrightunsigned(key_hash, 64 - FILTER_BLOCK_BITS), bits
