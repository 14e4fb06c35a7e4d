"""Spark session setup tuned for the lake. The library gives the same results in any session."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Display timestamps in the time zone used to derive all hours and dates.
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent long-running streams from accumulating checkpoints for every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run has more plans than the default cache size of 100, so a rerun would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of a column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")

_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. On a cluster, leave ``master`` unset."""
    builder = SparkSession.builder.appName("flightlake").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def min_heap_bytes(spark: SparkSession) -> int:
    """Return the smallest configured heap size across the driver and executors, in bytes."""
    memory_keys = ["spark.driver.memory"] + (
        [] if is_local(spark) else ["spark.executor.memory"]
    )
    return min(_heap_bytes(spark.conf.get(key, "1g")) for key in memory_keys)


def _heap_bytes(size: str) -> int:
    """Convert a memory setting to bytes. As in Spark, the default unit is MiB."""
    number, unit = re.fullmatch(r"(\d+)([bkmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "m")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys until the last context using them exits."""
    with _override_lock:
        managed_keys = [
            key
            for key in settings
            if _override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _override_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _override_lock:
            for key in managed_keys:
                _override_counts[spark, key] -= 1
                if not _override_counts[spark, key]:
                    del _override_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that a small job does not leave the cluster idle.

    Jobs inherit the caller's job group and tags. All jobs finish before the first error is raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
