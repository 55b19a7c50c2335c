"""Upsert rows into tables and apply the order line change log (CDC)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from orderlapse.operators.joins import anti_join_keys
from orderlapse.sources.schemas import LINE_COLUMNS

DELETE_OP = "D"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``sequence_col``.

    The rank limit is also applied map-side, so each task shuffles at most one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(desc(sequence_col))
    ranked = df.withColumn("recency", row_number().over(window))
    return ranked.filter(col("recency") == 1).drop("recency")


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``current`` using null-safe key matching.

    Each input is read only once, as required for the output of a stateful stream.
    """
    combined = current.withColumn("generation", lit(0)).unionByName(
        updates.withColumn("generation", lit(1))
    )
    return get_latest_per_key(combined, keys, "generation").drop("generation")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` per line, regardless of arrival order."""
    return get_latest_per_key(changes, ["line_id"], "change_id")


def is_deleted() -> Column:
    """Return whether a change is a delete operation."""
    return col("change_type") == DELETE_OP


def apply_changes(
    items: DataFrame, changes: DataFrame, max_broadcast: int = 0
) -> DataFrame:
    """Apply each order line's latest change, using its ``changed_at`` as the new ``loaded_at``.

    A non-delete change replaces all existing rows for its line with exactly one row. With up to
    ``max_broadcast`` changes, no lines are shuffled; above that, only lines that may have changed
    are shuffled. A value of 0 disables broadcasting and shuffles all lines.
    """
    upserts = get_latest_changes(changes).filter(~is_deleted())
    loaded_at = col("changed_at").alias("loaded_at")
    unchanged = anti_join_keys(items, changes, "line_id", max_broadcast)
    return unchanged.unionByName(upserts.select(*LINE_COLUMNS, loaded_at))
