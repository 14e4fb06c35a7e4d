"""Tests that streaming output is independent of arrival order, micro-batch boundaries, and restarts."""

import os
from dataclasses import dataclass, replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flightlake.errors import LakeError
from flightlake.plans.lake import Lake
from flightlake.queries import inputs
from flightlake.queries.sql_text import sql_text
from flightlake.sources.raw import RAW_TABLES, raw_path
from flightlake.sources.storage import create_temp_dir
from flightlake.streaming import ingest, live
from flightlake.streaming.runner import (
    StreamRunner,
    read_response_stream,
    read_table_stream,
)
from tests.comparison import assert_rows_equal, get_data_file_mtimes, run_sql
from tests.made_up import (
    DAY,
    HOUR,
    START_EPOCH,
    at,
    make_response,
    state,
    create_arrow_table,
)

# Maps each reference SQL name to (streaming job, raw source table, sink table getter).
JOBS = {
    "stream_snapshot_ingest": (
        ingest.ingest_stream,
        "snapshot_responses",
        Lake.silver_states.fget,
    ),
    "stream_replay_filter": (
        ingest.filter_replays,
        "state_vectors",
        ingest.positions_table,
    ),
    "stream_gold_enrichment": (
        ingest.enrich_stream,
        "state_vectors",
        ingest.live_gold_table,
    ),
    "stream_hourly_traffic": (
        live.track_hourly_traffic,
        "state_vectors",
        live.hourly_traffic_table,
    ),
    "stream_last_known_position": (
        live.track_last_positions,
        "state_vectors",
        live.last_position_table,
    ),
    "stream_emergency_episodes": (
        live.track_emergencies,
        "state_vectors",
        live.episode_table,
    ),
    "stream_registry_upsert": (
        live.apply_registry_changes,
        "registry_updates",
        live.live_aircraft_table,
    ),
}


@dataclass(frozen=True)
class CrashingStreamRunner(StreamRunner):
    """Runner that fails after writing its second micro-batch, before the checkpoint commit."""

    def start(self, stream_df, write_batch, mode="append"):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash")

        return super().start(stream_df, write_then_crash, mode)


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_crash_with_out_of_order_input(
    large_spark, odd_dir, tmp_path: Path, name
):
    job, source, get_sink_table = JOBS[name]
    lake = inputs.lake_with_registry(large_spark, odd_dir)
    landing_dir = tmp_path / "landing"
    rows = pq.read_table(raw_path(odd_dir, source))
    batch_size = len(rows) // 3
    landing_dir.mkdir()

    def run_job(runner_cls: type[StreamRunner], *batches) -> None:
        for batch in batches:
            pq.write_table(
                batch, landing_dir / f"{len(os.listdir(landing_dir))}.parquet"
            )
        stream_df = read_table_stream(
            lake.spark, str(landing_dir), RAW_TABLES[source], maxFilesPerTrigger="1"
        )
        job(
            stream_df, lake, runner_cls(str(tmp_path / "checkpoint"))
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_job(
            CrashingStreamRunner, rows[:batch_size], rows[batch_size : 2 * batch_size]
        )
    run_job(StreamRunner, rows[:0], rows[2 * batch_size :])

    expected = run_sql(sql_text(name), odd_dir)
    assert_rows_equal(
        get_sink_table(lake).read().select(*expected.column_names), expected
    )
    if job is ingest.ingest_stream:
        assert lake.bronze_states.read().count() == len(expected)


def test_bucket_count_mismatch_raises(spark, lake, odd_dir):
    states_df = read_table_stream(
        spark, raw_path(odd_dir, "state_vectors"), RAW_TABLES["state_vectors"]
    )
    live.track_emergencies(
        states_df, lake, StreamRunner(create_temp_dir(spark))
    ).awaitTermination()
    with pytest.raises(LakeError, match="16 address buckets"):
        live.get_emergency_report_table(replace(lake, address_buckets=16))


def test_files_are_ingested_exactly_once_regardless_of_age(spark, lake, tmp_path: Path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(filename: str, payload: str, offset_seconds: int) -> None:
        (landing_dir / filename).write_text(payload)
        os.utime(landing_dir / filename, (0, START_EPOCH + offset_seconds))
        runner = StreamRunner(str(tmp_path / "checkpoint"))
        ingest.ingest_stream(
            read_response_stream(spark, str(landing_dir)), lake, runner
        ).awaitTermination()

    write_and_ingest("error.json", "<html>a made-up error page</html>", 30 * DAY)
    write_and_ingest("new.json", make_response(0, 30 * DAY, "a")["payload"], 30 * DAY)
    write_and_ingest("old.json", make_response(0, HOUR, "a", "b")["payload"], 2 * HOUR)

    assert_rows_equal(
        lake.read_hours().select("icao24", "snapshot_hour", "extraction_timestamp"),
        [
            ("a", "2024-03-30-00", at(30 * DAY)),
            ("a", "2024-02-29-01", at(2 * HOUR)),
            ("b", "2024-02-29-01", at(2 * HOUR)),
        ],
    )


def feed(job, lake: Lake, base_dir: Path, rows: list[dict], **runner_options) -> None:
    """Write state rows to the landing directory under `base_dir` and run the job until it catches up."""
    landing_dir = base_dir / "landing"
    schema = RAW_TABLES["state_vectors"]
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, schema),
        landing_dir / f"{len(os.listdir(landing_dir))}.parquet",
    )
    runner = StreamRunner(str(base_dir / "checkpoint"), **runner_options)
    job(
        read_table_stream(lake.spark, str(landing_dir), schema), lake, runner
    ).awaitTermination()


def test_live_gold_keeps_all_rows_from_two_streams(spark, odd_dir, tmp_path: Path):
    lake = inputs.lake_with_registry(spark, odd_dir)
    feed(ingest.enrich_stream, lake, tmp_path / "one", [state("a")] * 5)
    feed(ingest.enrich_stream, lake, tmp_path / "other", [state("b")] * 2)
    assert_rows_equal(
        ingest.live_gold_table(lake).read().select("icao24"), zip("aaaaabb")
    )


def test_small_batch_appends_only_changed_rows_until_compaction(
    spark, lake, tmp_path: Path
):
    def ingest_positions(offset_seconds: int, num_aircraft: int) -> None:
        rows = [
            state(str(n), offset_seconds, latitude=1.0, longitude=2.0)
            for n in range(num_aircraft)
        ]
        feed(live.track_last_positions, lake, tmp_path, rows, partitions=3)

    table = live.last_position_table(lake)
    ingest_positions(0, 200)
    mtimes = get_data_file_mtimes(table.changes.path)
    ingest_positions(60, 30)
    assert mtimes.items() <= get_data_file_mtimes(table.changes.path).items()
    assert table.changes.read().count() == 230
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3

    latest_positions = table.read().toArrow()
    live.compact_logs(lake)
    assert len(latest_positions) == 200
    assert_rows_equal(table.changes.read(), latest_positions)
