"""Build the version history of each order line with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    min_by,
    row_number,
    shiftright,
    when,
)

from orderlapse.operators.changes import is_deleted, get_latest_per_key
from orderlapse.operators.joins import split_by_bloom_filter
from orderlapse.sources.schemas import LINE_COLUMNS

RECORD_COLUMNS = (*LINE_COLUMNS, "change_id", "is_deleted", "recorded_at")
VERSION_COLUMNS = (
    *LINE_COLUMNS,
    "version",
    "change_id",
    "valid_from",
    "valid_to",
    "is_deleted",
)
# A line's changes are numbered within change log chunks of 2**16 change IDs.
CHUNK_BITS = 16


def items_to_records(items: DataFrame) -> DataFrame:
    """Convert line table rows to history records with a null change_id."""
    null_change_id = lit(None).cast("bigint")
    return items.select(*LINE_COLUMNS, null_change_id, lit(False), "loaded_at").toDF(
        *RECORD_COLUMNS
    )


def changes_to_records(changes: DataFrame) -> DataFrame:
    """Deduplicate the change log by change_id and convert it to history records."""
    deduplicated = get_latest_per_key(changes, ["change_id"], "changed_at")
    return deduplicated.select(
        *LINE_COLUMNS, "change_id", is_deleted(), "changed_at"
    ).toDF(*RECORD_COLUMNS)


def build_line_history(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the version history of all lines from the line table and its change log.

    Unchanged lines have only an initial version, so they can skip the shuffle.
    """
    candidates, unchanged = split_by_bloom_filter(
        items_to_records(items), changes, "line_id"
    )
    open_ended = unchanged.withColumn("valid_to", lit(None))
    return assign_line_versions(candidates.union(changes_to_records(changes))).union(
        _to_initial_versions(open_ended)
    )


def assign_line_versions(records: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Add ``version``, ``valid_from`` and ``valid_to``, given all ``records`` for a set of lines.

    Line table rows are version 0, and changes are numbered from 1 in change_id order. A version is
    valid from its recorded time, but never before an earlier version, until the next one starts.

    To avoid sorting all changes of a hot line in one task, each log chunk is numbered separately.
    A window over one row per chunk supplies the version offset and boundary timestamps.
    """
    is_change = col("change_id").isNotNull()
    keys = ["line_id", "stretch"]
    records = records.withColumn("stretch", shiftright("change_id", chunk_bits))

    line_window = Window.partitionBy("line_id").orderBy(
        col("stretch").asc_nulls_first()
    )
    preceding_window = line_window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        records.groupBy(*keys)
        .agg(
            count("change_id").alias("changes"),
            F.max("recorded_at").alias("latest"),
            min_by("recorded_at", "change_id").alias("opening"),
        )
        .select(
            *keys,
            "opening",
            coalesce(F.sum("changes").over(preceding_window), lit(0)).alias(
                "changes_before"
            ),
            F.max("latest").over(preceding_window).alias("latest_before"),
            lead("opening").over(line_window).alias("next_opening"),
        )
        .filter(col("stretch").isNotNull())
    )

    chunk_window = Window.partitionBy(*keys).orderBy("change_id")
    valid_from = greatest("latest_before", F.max("recorded_at").over(chunk_window))
    next_recorded_at = coalesce(lead("recorded_at").over(chunk_window), "next_opening")
    change_versions = records.filter(is_change).join(chunks, keys)
    change_versions = change_versions.withColumns(
        {
            "version": (col("changes_before") + row_number().over(chunk_window)).cast(
                "int"
            ),
            "valid_from": valid_from,
            "valid_to": when(
                next_recorded_at.isNotNull(), greatest(valid_from, next_recorded_at)
            ),
        }
    )

    first_changes = chunks.filter(col("changes_before") == 0).select(
        "line_id", greatest("latest_before", "opening").alias("valid_to")
    )
    initial_records = records.filter(~is_change).join(
        first_changes.hint("rebalance"), "line_id", "left"
    )
    return _to_initial_versions(initial_records).union(
        change_versions.select(*VERSION_COLUMNS, "recorded_at")
    )


def _to_initial_versions(records: DataFrame) -> DataFrame:
    """Convert line table records that already have ``valid_to`` to version 0 rows."""
    initial_versions = records.withColumns(
        {"version": lit(0), "valid_from": col("recorded_at")}
    )
    return initial_versions.select(*VERSION_COLUMNS, "recorded_at")
