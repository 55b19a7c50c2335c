"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit

from orderlapse.operators.joins import broadcast_if_small
from orderlapse.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to the shared scratch directory with shuffle file cleanup enabled.

    Without cleanup, shuffle files remain until garbage collection, so a multi-step job needs
    enough disk space for all of its steps at once.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(frame)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def make_temp_column_names(frame: DataFrame, *names: str) -> list[str]:
    """Prefix ``names`` with underscores so they do not collide with the columns of ``frame``."""
    existing_columns = {column.lower() for column in frame.columns}
    prefix = "_"
    while any(prefix + name in existing_columns for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def exclude_doc_ids(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop ``documents`` whose doc_id is in the materialized ``ids_df`` (null-safe anti join).

    The documents are shuffled only if a row count shows that ``ids_df`` is too large to broadcast.
    """
    (join_key,) = make_temp_column_names(documents, "id")
    excluded_ids_df = broadcast_if_small(ids_df.select(col("doc_id").alias(join_key)))
    return documents.join(
        excluded_ids_df, col("doc_id").eqNullSafe(col(join_key)), "left_anti"
    )
