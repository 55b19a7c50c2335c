"""Aggregate by high-cardinality keys while keeping task size independent of table size."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

# For narrow rows, this keeps each task's hash table to tens of megabytes.
ROWS_PER_TASK = 500_000
# Number of keys sampled per task's worth of rows when planning the partitioning.
SAMPLES_PER_TASK = 100
# A key is hot if it accounts for at least this fraction of a task's rows.
HOT_KEY_FRACTION = 0.25


def aggregate_in_bounded_tasks(
    aggregate: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    key: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``aggregate(df)`` in bounded tasks; no group may span multiple values of ``key``.

    With nearly unique keys, map-side aggregation barely reduces the data but holds a whole file
    split in a hash table. Rows are therefore repartitioned first, based on the row count. Only hot
    keys, which would cause partition skew, are aggregated map-side.

    The key column is sampled eagerly to choose the partition count and detect hot keys. The sample
    only affects partitioning: all rows are aggregated, and the result does not depend on it.
    """
    key_hash = xxhash64(key)
    fraction = min(SAMPLES_PER_TASK / rows_per_task, 1.0)
    sample_counts = (
        df.select(key_hash.alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    is_frequent = col("count") >= HOT_KEY_FRACTION * rows_per_task * fraction
    sample_size, hot_hashes = sample_counts.agg(
        F.sum("count"), collect_list(when(is_frequent, col("hash")))
    ).first()

    required_partitions = math.ceil((sample_size or 0) / fraction / rows_per_task)
    num_partitions = max(
        required_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    if not hot_hashes:
        return aggregate(df.repartition(num_partitions, key))
    is_hot = key_hash.isin(hot_hashes)
    repartitioned = df.filter(~is_hot).repartition(num_partitions, key)
    return aggregate(repartitioned).unionByName(aggregate(df.filter(is_hot)))
