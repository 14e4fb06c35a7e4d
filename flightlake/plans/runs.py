"""End-to-end pipelines from landed snapshots and a registry download to Gold.

``snapshots`` is a landing directory of JSON files or a Parquet table of responses. ``registry`` is
a CSV file, a directory of CSV files, or a Parquet table of CSV records. Both also accept a
DataFrame, of responses and parsed registry rows respectively.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame

from flightlake.operators.gates import require_non_empty
from flightlake.plans import audits, layers, loads
from flightlake.plans.lake import Lake
from flightlake.session import run_concurrently
from flightlake.sources.registry import scan_registry
from flightlake.sources.snapshots import parse_responses, scan_responses
from flightlake.sources.storage import cached, materialize

log = logging.getLogger(__name__)

Input = str | DataFrame

STAGES = (
    "bronze_aircraft",
    "silver_aircraft",
    "bronze_states",
    "silver_states",
    "gold_states",
)


def run_pipeline(
    lake: Lake,
    snapshots: Input,
    registry: Input,
    layout: str = "all",
    stop_after: str = STAGES[-1],
) -> None:
    """Run the scheduled pipeline: overwrite the registry, append new states, and rebuild Gold.

    Reruns are idempotent and resume an incomplete run, whether it failed or ``stop_after`` ended it
    at one of ``STAGES``. Previously loaded responses are not parsed, and only the hourly Bronze
    partitions with new responses are read and refined.
    """
    with _new_snapshots(lake, snapshots) as (_, load_states):
        _run_stages(lake, load_states, registry, layout, stop_after)


def run_incremental(lake: Lake, snapshots: Input, registry: Input) -> DataFrame:
    """Run the scheduled pipeline and report the rows added, skipped and enriched per hour."""
    with _new_snapshots(lake, snapshots) as (parsed, load_states):
        baseline = materialize(
            audits.capture_run_baseline(lake, layers.bronze_states(parsed))
        )
        _run_stages(lake, load_states, registry, "standard")
    return materialize(audits.audit_run_changes(lake, baseline))


def run_audited(lake: Lake, snapshots: Input, registry: Input) -> DataFrame:
    """Load, audit, enrich and export data for analysis, returning one row of summary metrics.

    The full reports are stored in the lake; see ``audits`` and ``Lake.report``.
    """
    run_pipeline(lake, snapshots, registry, stop_after="silver_states")
    reports = audits.audit_silver(lake)
    loads.rebuild_gold(lake, "standard")
    reports |= audits.audit_gold(lake)
    loads.export_gold(lake)
    return audits.summarize(lake, reports)


def run_compact(lake: Lake, snapshots: Input, registry: Input) -> None:
    """Bulk-append snapshots, then publish and export Gold in the compact layout.

    This skips deduplication against existing states, so pass each snapshot only once.
    """
    with _cached_snapshots(_resolve_responses(lake, snapshots)) as parsed:
        append_states = partial(loads.load_snapshots, lake, parsed, skip_stored=False)
        _run_stages(lake, append_states, registry, "compact")
    loads.export_gold(lake)


def import_history(
    lake: Lake, states: DataFrame, registry: DataFrame, layout: str = "standard"
) -> None:
    """Populate a lake from externally stored Bronze states and registry data."""
    _run_stages(
        lake, partial(loads.load_bronze_history, lake, states), registry, layout
    )


def _resolve_responses(lake: Lake, snapshots: Input) -> DataFrame:
    return (
        scan_responses(lake.spark, snapshots)
        if isinstance(snapshots, str)
        else snapshots
    )


def _cached_snapshots(responses: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the parsed snapshots within a ``with`` block so they are parsed only once."""
    return cached(parse_responses(responses).drop("payload"))


@contextmanager
def _new_snapshots(
    lake: Lake, snapshots: Input
) -> Iterator[tuple[DataFrame, Callable[[], None]]]:
    """Yield the snapshots not yet loaded and a callback that loads them into Bronze."""
    responses, n_loaded = loads.find_unloaded_responses(
        lake, _resolve_responses(lake, snapshots)
    )

    def load_states() -> None:
        # An input with no states is an error, but an input with no new states is valid.
        if n_loaded and parsed.filter("status = 'ok'").isEmpty():
            loads.record_unreadable_responses(lake, parsed)
        else:
            loads.load_snapshots(lake, parsed)
        lake.loaded_responses.append(parsed)

    with _cached_snapshots(responses) as parsed:
        yield parsed, load_states


def _run_stages(
    lake: Lake,
    load_states: Callable[[], None],
    registry: Input,
    layout: str,
    stop_after: str = STAGES[-1],
) -> None:
    """Load the registry and states through to Silver concurrently, then join them into Gold."""
    if stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; choose from {STAGES}")
    if isinstance(registry, str):
        registry = scan_registry(lake.spark, registry)
    stage_writers = {
        "bronze_aircraft": partial(loads.load_bronze_registry, lake, registry),
        "silver_aircraft": partial(loads.load_silver_registry, lake),
        "bronze_states": load_states,
        "silver_states": partial(loads.refine_pending, lake),
        "gold_states": partial(loads.rebuild_gold, lake, layout),
    }

    def write_stages(*stages: str) -> None:
        for stage in stages:
            if STAGES.index(stage) <= STAGES.index(stop_after):
                log.info("writing %s", stage)
                stage_writers[stage]()

    # States are appended, not overwritten, so abort on a failed download before writing any.
    require_non_empty(registry, "the registry download")
    run_concurrently(
        lake.spark,
        partial(write_stages, "bronze_aircraft", "silver_aircraft"),
        partial(write_stages, "bronze_states", "silver_states"),
    )
    write_stages("gold_states")
