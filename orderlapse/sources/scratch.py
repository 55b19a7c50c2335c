"""Working storage in the shared folder that ``spark.checkpoint.dir`` names.

What is kept there survives the loss of any executor.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlapse.sources.filesystem import UniqueFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_STEP_FOLDERS: ContextVar[list[UniqueFolder]] = ContextVar("steps")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured scratch root, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_folder = UniqueFolder(
        spark, Path(tempfile.gettempdir()).as_uri(), "orderlapse"
    )
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the scratch root and return its path."""
    return UniqueFolder(spark, get_scratch_root(spark), prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage, keeping the data until the application exits.

    The data is written as Parquet, so downstream steps benefit from column pruning and Spark
    plans joins using its actual size.
    """
    spark = df.sparkSession
    folder = UniqueFolder(spark, get_scratch_root(spark), "work")
    folder.remove_at_exit()
    _STEP_FOLDERS.get([]).append(folder)
    df.write.parquet(folder.path, mode="append")
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def passing_steps() -> Iterator[Callable[[], None]]:
    """On exit, delete all but the last DataFrame this thread materialized inside the block.

    Yields a callback that runs the same cleanup immediately, for use in loops.
    """
    step_folders: list[UniqueFolder] = []

    def remove_intermediates() -> None:
        while len(step_folders) > 1:
            step_folders.pop(0).remove()

    token = _STEP_FOLDERS.set(step_folders)
    try:
        yield remove_intermediates
    finally:
        _STEP_FOLDERS.reset(token)
        remove_intermediates()
        _STEP_FOLDERS.get([]).extend(step_folders)
