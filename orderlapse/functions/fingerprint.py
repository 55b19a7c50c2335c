"""Row fingerprints for detecting duplicates without shuffling entire rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, xxhash64


def fingerprint_columns(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the full values of ``columns``, as two grouping columns.

    Nulls compare equal. ``xxhash64`` skips nulls, so a null flag is hashed with each value.
    """
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return [
        xxhash64(lit(seed), *hash_inputs).alias(f"fingerprint_{seed}")
        for seed in (1, 2)
    ]
