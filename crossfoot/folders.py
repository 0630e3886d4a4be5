"""Read-only directory utilities for any file system accessible to Spark."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def _glob_statuses(spark: SparkSession, pattern: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []


def _glob_in_folder(spark: SparkSession, folder: str, pattern: str):
    return _glob_statuses(spark, f"{escape_glob(folder)}/{pattern}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    return any(status.isFile() for status in _glob_statuses(spark, escape_glob(path)))


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths matching a glob, relative to ``folder``."""
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString()
        for status in _glob_in_folder(spark, folder, pattern)
    )
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def find_first(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the name of the first glob match, if any, without fetching the rest from the JVM."""
    statuses = _glob_in_folder(spark, folder, pattern)
    return statuses[0].getPath().getName() if statuses else None


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries matching a glob. Return 0 if the folder does not exist."""
    return len(_glob_in_folder(spark, folder, pattern))
