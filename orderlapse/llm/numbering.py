"""Consecutive global row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from orderlapse.llm.frames import get_shuffle_partitions, make_temp_column_names

RANGES_PER_PARTITION = 4
MAX_RANGES = 1 << 15
SAMPLES_PER_RANGE = 8
MIN_LONG = -(2**63)


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> NumberedRows:
    """Add a zero-based row number as ``output_col``, ordered by the integer keys ``order_by``.

    Rows are range-partitioned using boundaries from a bounded sample. Each range is numbered
    independently and offset by the exact count of preceding rows, so the sample affects only load
    balance. Later keys are added to the boundaries if the earlier ones are skewed. Nulls sort
    first; rows that tie on all keys get consecutive numbers in arbitrary order.
    """
    sort_keys = [coalesce(key.cast("long"), lit(MIN_LONG)) for key in order_by]
    row_count = df.count()
    for n_keys in range(1, len(sort_keys) + 1):
        range_key = struct(
            *(key.alias(f"col{i + 1}") for i, key in enumerate(sort_keys[:n_keys]))
        )
        boundaries = _sample_range_boundaries(df, range_key, row_count)
        if not any(low == high for low, high in zip(boundaries, boundaries[2:])):
            break

    (range_col,) = make_temp_column_names(df, "range")
    with_ranges = df.withColumn(range_col, _find_range_index(range_key, boundaries))
    range_sizes = dict(with_ranges.groupBy(range_col).count().collect())
    offsets = accumulate(
        (range_sizes.get(i, 0) for i in range(len(boundaries))), initial=0
    )
    offset = get(expr(f"array({_format_long_literals(offsets)})"), col(range_col))
    local_rank = row_number().over(Window.partitionBy(range_col).orderBy(*sort_keys))
    return NumberedRows(
        with_ranges.withColumn(output_col, offset + local_rank - 1).drop(range_col),
        row_count,
    )


def row_hash(df: DataFrame) -> Column:
    """Hash each row for deterministic tie-breaking, skipping columns that contain maps."""
    escaped_names = (
        name.replace("`", "``") for name, dtype in df.dtypes if "map<" not in dtype
    )
    hashable_cols = [col(f"`{name}`") for name in escaped_names]
    return xxhash64(*hashable_cols, *(column.isNull() for column in hashable_cols))


def _sample_range_boundaries(
    df: DataFrame, range_key: Column, row_count: int
) -> list[tuple[int, ...]]:
    sample_size = SAMPLES_PER_RANGE * min(
        RANGES_PER_PARTITION * get_shuffle_partitions(df), MAX_RANGES
    )
    sample = df.select(range_key).sample(
        min(1.0, sample_size / max(row_count, 1)), seed=0
    )
    return sorted(tuple(row[0]) for row in sample.collect())[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]


def _find_range_index(range_key: Column, boundaries: list[tuple[int, ...]]) -> Column:
    """Count the sorted ``boundaries`` at or below ``range_key`` using binary search."""
    if not boundaries:
        return lit(0)
    boundary_array = expr(
        "array({})".format(
            ", ".join(f"struct({_format_long_literals(bound)})" for bound in boundaries)
        )
    )
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= range_key, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _format_long_literals(values: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in values)
