"""Tests for temporary session defaults, concurrent job execution and heap size parsing."""

import threading
import time
from unittest.mock import Mock

import pytest

from flightlake.session import run_concurrently, default_settings, min_heap_bytes

OPEN = "spark.flightlake.test.open"
CHOSEN = "spark.flightlake.test.chosen"


def test_defaults_preserve_existing_config_and_reset_after_last_context_exits(spark):
    session = spark.newSession()
    session.conf.set(CHOSEN, "own")
    first, second = (
        default_settings(session, {OPEN: "ours", CHOSEN: "ours"}) for _ in range(2)
    )

    # Context managers in different threads can exit in any order.
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (session.conf.get(OPEN), session.conf.get(CHOSEN)) == ("ours", "own")
    assert (session.conf.get(OPEN, None), session.conf.get(CHOSEN)) == (None, "own")


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def job() -> str:
        barrier.wait()
        return sc.getLocalProperty(OPEN)

    sc.setLocalProperty(OPEN, "inherited")
    try:
        assert run_concurrently(spark, job, job) == ["inherited", "inherited"]
    finally:
        sc.setLocalProperty(OPEN, None)


def test_waits_for_running_jobs_when_one_fails(spark):
    completed_jobs = []

    def slow_job() -> None:
        time.sleep(0.2)
        completed_jobs.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_job)
    assert completed_jobs == ["slow"]


@pytest.mark.parametrize("size", ["512", "512m", " 512MB", "524288k", "536870912b"])
def test_heap_size_parsing_matches_spark(size):
    mock_spark = Mock(
        conf={"spark.executor.memory": size}, **{"sparkContext.master": "yarn"}
    )
    assert min_heap_bytes(mock_spark) == 512 * 1024**2
