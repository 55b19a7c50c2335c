"""Helpers built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class UniqueFolder:
    """A newly created, uniquely named folder. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._files, self._folder = _get_fs_and_path(spark, self.path)
        self._files.mkdirs(self._folder)

    def add_subfolder(self, name: str) -> None:
        self._files.mkdirs(self._folder.suffix(f"/{name}"))

    def remove(self) -> None:
        self._files.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._folder)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under ``folder`` that match the glob ``pattern``."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or [])
    depth = pattern.count("/") + 1
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def parquet_sql_identifier(spark: SparkSession, path: str) -> str:
    """Return a SQL identifier for querying the Parquet files at ``path`` from any session."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return "parquet.`{}`".format(
        fs.makeQualified(hadoop_path).toString().replace("`", "``")
    )


def escape_glob(path: str) -> str:
    """Escape the glob metacharacters in ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
