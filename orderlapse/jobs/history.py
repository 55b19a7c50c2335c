"""Maintain order line version history, so cancellations can be traced after reports change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlapse.operators.history import (
    RECORD_COLUMNS,
    VERSION_COLUMNS,
    changes_to_records,
    build_line_history,
    assign_line_versions,
)
from orderlapse.operators.joins import (
    broadcast_if_small,
    split_by_bloom_filter,
    find_new_rows,
)
from orderlapse.sources.buckets import BucketedTable, line_bucket
from orderlapse.sources.scratch import materialize
from orderlapse.sources.tables import Sources


def update_history(sources: Sources, output: str) -> DataFrame:
    """Apply new changes to ``<output>/order_line_history`` and return all line versions.

    The first run bootstraps from the order line table; sources are never modified. Later runs
    recompute version numbers and validity ranges for every line with a new change, so late-arriving
    changes are ordered correctly. Only the affected buckets are replaced, atomically, so an
    interrupted run leaves the table unchanged. Nothing is written if there are no new changes.
    """
    full_history_df = build_line_history(sources.items, sources.changes)
    path = f"{output}/order_line_history"
    history = BucketedTable(sources.spark, path, line_bucket(), full_history_df.schema)
    if history.versions():
        _apply_changes_to_history(history, sources.changes)
    else:
        history.write(full_history_df)
    return history.read().select(*VERSION_COLUMNS)


def _apply_changes_to_history(history: BucketedTable, changes_df: DataFrame) -> None:
    new_changes_df = find_new_rows(
        changes_df, history.read(history.touched(changes_df)), "change_id"
    )
    if new_changes_df is None:
        return
    records_df = materialize(changes_to_records(new_changes_df))
    affected_buckets = history.touched(records_df)
    line_ids_df = broadcast_if_small(records_df.select("line_id"))
    candidates_df, unmatched_df = split_by_bloom_filter(
        history.read(affected_buckets), records_df, "line_id"
    )
    existing_df = candidates_df.join(line_ids_df, "line_id", "left_semi").select(
        *RECORD_COLUMNS
    )
    recomputed_df = assign_line_versions(existing_df.union(records_df))
    unchanged_df = candidates_df.join(line_ids_df, "line_id", "left_anti").unionByName(
        unmatched_df
    )
    history.write(unchanged_df.unionByName(recomputed_df), affected_buckets)
