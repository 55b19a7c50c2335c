"""Maintain a replica of the order line table by merging its change log."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, localtimestamp
from pyspark.sql.types import StructType

from orderlapse.operators.changes import apply_changes
from orderlapse.operators.joins import MAX_BROADCAST_ROWS, semi_join_keys
from orderlapse.sources.buckets import BucketedTable, line_bucket
from orderlapse.sources.schemas import CHANGES, ITEMS, LANDING, LINE_COLUMNS, SCHEMAS
from orderlapse.sources.stored import AppendOnlyTable
from orderlapse.sources.tables import Sources

# A journal entry is either a change or a landing record; the latter has a null change_id.
JOURNAL_SCHEMA = StructType([*SCHEMAS[CHANGES], SCHEMAS[LANDING]["landing_id"]])


def merge_changes(
    sources: Sources, output: str, landed: DataFrame | None = None
) -> DataFrame:
    """Apply the change log to ``<output>/store_order_items`` and return that copy of the lines.

    The first run starts the copy from the source table, which is never written to. Accepted
    landing records in ``landed`` join it once each, as loaded now, unless their line has a change.

    A run first adds to ``<output>/line_journal`` what is new: the changes, deletes included, that
    beat all earlier ones of their line. So pieces of the log can come in any order, and more than
    once, with the same result. It then rewrites only the buckets of the copy that the entries not
    yet applied fall in. If nothing is new, nothing is written.
    """
    journal = AppendOnlyTable(sources.spark, f"{output}/line_journal", JOURNAL_SCHEMA)
    unapplied_dfs = [_get_unapplied_changes(sources.changes, journal.read())]
    if landed is not None:
        unapplied_dfs.append(_get_unapplied_lines(landed, journal.read()))
    if entry_dfs := [df for df in unapplied_dfs if df is not None]:
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        journal.append(reduce(union_by_name, entry_dfs).to(JOURNAL_SCHEMA))

    # Replica version n includes all journal versions below n.
    replica = BucketedTable(
        sources.spark, f"{output}/{ITEMS}", line_bucket(), SCHEMAS[ITEMS]
    )
    current_version = replica.latest_version()
    target_version = len(journal.versions())
    if current_version is None:
        replica.write(_apply(sources.items, journal.read()), version=target_version)
    elif current_version < target_version:
        pending_df = journal.read(after=current_version - 1)
        affected_buckets = replica.touched(pending_df)
        replica.write(
            _apply(replica.read(affected_buckets), pending_df),
            affected_buckets,
            target_version,
        )
    return replica.read()


def _get_unapplied_changes(
    changes_df: DataFrame, journal_df: DataFrame
) -> DataFrame | None:
    """Return each line's latest change if it is newer than the journal's, comparing IDs only."""
    incoming_df = changes_df.select("line_id", "change_id")
    journaled_df = journal_df.select("line_id", col("change_id").alias("known"))
    latest_df = (
        incoming_df.unionByName(journaled_df, allowMissingColumns=True)
        .groupBy("line_id")
        .agg(F.max("change_id").alias("change_id"), F.max("known").alias("known"))
    )
    newer_df = latest_df.filter(
        col("known").isNull() | (col("change_id") > col("known"))
    )
    return semi_join_keys(changes_df, newer_df.dropna(subset="change_id"), "change_id")


def _get_unapplied_lines(landed: DataFrame, journal_df: DataFrame) -> DataFrame | None:
    """Return landing records that are neither in the journal nor superseded by a change in it."""
    new_ids_df = landed.select("landing_id", "line_id").join(
        journal_df, "landing_id", "left_anti"
    )
    unchanged_df = new_ids_df.join(
        journal_df.dropna(subset="change_id"), "line_id", "left_anti"
    )
    timestamped_df = landed.withColumn("changed_at", localtimestamp())
    return semi_join_keys(timestamped_df, unchanged_df, "landing_id")


def _apply(lines_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    is_change = col("change_id").isNotNull()
    landed_df = entries_df.filter(~is_change).select(
        *LINE_COLUMNS, col("changed_at").alias("loaded_at")
    )
    return apply_changes(
        lines_df.unionByName(landed_df),
        entries_df.filter(is_change),
        MAX_BROADCAST_ROWS,
    )
