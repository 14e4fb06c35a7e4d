"""Helpers for Hadoop-compatible file systems and the cluster's shared checkpoint directory.

Data that must survive executor loss is stored under ``spark.checkpoint.dir``.
"""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from flightlake.session import is_local

# Smaller splits are not worth the overhead of an extra task.
_MIN_SPLIT_BYTES = 1024**2


def join_path(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *segments])


def list_directory(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of a directory's direct children, or nothing if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if file_system.exists(path):
        entries = file_system.listStatusIterator(path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Uses ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory. If
    neither is set, a local session gets a temporary directory and any other raises an error.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir and is_local(spark):
        sc.setCheckpointDir(_get_local_temp_dir())
        shared_dir = sc.getCheckpointDir()
    if not shared_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_temp_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    temp_dir = join_path(get_shared_dir(spark), f"flightlake-{uuid.uuid4().hex}")
    file_system, path = _get_filesystem_and_path(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


@contextmanager
def swapped_in(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a sibling staging directory that replaces ``folder`` if the block succeeds.

    The previous contents are moved to a timestamped backup under ``<folder>.replaced``.
    """
    version = f"{datetime.now(UTC):%Y-%m-%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{folder.rstrip('/')}.staged-{version}"
    file_system, target_path = _get_filesystem_and_path(spark, folder)
    _, staging_path = _get_filesystem_and_path(spark, staging_dir)
    _, backup_path = _get_filesystem_and_path(
        spark, f"{folder.rstrip('/')}.replaced/{version}"
    )
    try:
        yield staging_dir
    except BaseException:
        file_system.delete(staging_path, True)
        raise
    file_system.mkdirs(backup_path.getParent())
    if not file_system.rename(target_path, backup_path):
        raise OSError(
            f"cannot move {folder} aside; its new content is at {staging_dir}"
        )
    if not file_system.rename(staging_path, target_path):
        file_system.rename(backup_path, target_path)
        raise OSError(f"cannot move {staging_dir} to {folder}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return _split_by_size(df.checkpoint())


def _split_by_size(checkpointed_df: DataFrame) -> DataFrame:
    """Coalesce a checkpoint by size, like a table scan, regardless of how many tasks wrote it."""
    spark = checkpointed_df.sparkSession
    rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
    file_system, path = _get_filesystem_and_path(spark, rdd.getCheckpointFile().get())
    total_bytes = file_system.getContentSummary(path).getLength()
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_bytes = min(
        max_partition_bytes,
        max(_MIN_SPLIT_BYTES, total_bytes / spark.sparkContext.defaultParallelism),
    )
    return checkpointed_df.coalesce(max(1, math.ceil(total_bytes / split_bytes)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lost partitions are recomputed from lineage."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="flightlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
