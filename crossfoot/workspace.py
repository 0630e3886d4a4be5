"""Manage storage for job outputs and for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import posixpath
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.crossfoot.outputDir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's part of the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and posixpath.normpath(urlparse(configured_dir).path) not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(_get_temporary_folder())
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path, separate from the expiring checkpoint directory.

    The path is under ``spark.crossfoot.outputDir``. If that is unset, it is under the warehouse
    directory or, in local mode, a temporary directory that is deleted when the process exits.
    """
    root = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    if not root and _is_local_mode(spark):
        root = _get_temporary_folder()
    return f"{root or spark.conf.get('spark.sql.warehouse.dir')}/{prefix}-{uuid.uuid4().hex}"


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_temporary_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="crossfoot-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, so readers of wide data can prune columns and partitions."""
    spark = rows.sparkSession
    staging_dir = f"{get_shared_folder(spark)}/staged-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir).select(*rows.columns)


def stage_and_release_shuffle(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` and have Spark immediately clean up the upstream shuffle files.

    A multi-step job then needs only enough disk for its largest step, not all steps combined.
    """
    conf = rows.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions and returns their results in order, or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
