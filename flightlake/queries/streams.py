"""Streaming queries. Each processes a raw table to completion and returns its sink table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightlake.plans.lake import Lake
from flightlake.queries.inputs import lake_with_registry
from flightlake.sources.raw import RAW_TABLES, raw_path
from flightlake.sources.storage import create_temp_dir
from flightlake.streaming import ingest, live
from flightlake.streaming.runner import StreamRunner, read_table_stream

StreamJob = Callable[[DataFrame, Lake, StreamRunner], StreamingQuery]


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed response exactly once and return the Silver states."""
    lake = _run_stream_to_completion(
        ingest.ingest_stream, Lake.temporary(spark), data_dir, "snapshot_responses"
    )
    return lake.read_hours()


def stream_replay_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft positions with replayed records deduplicated."""
    lake = _run_stream_to_completion(
        ingest.filter_replays, Lake.temporary(spark), data_dir
    )
    return ingest.positions_table(lake).read().drop("snapshot_hour")


def stream_gold_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming states and return them in the compact Gold layout."""
    lake = _run_stream_to_completion(
        ingest.enrich_stream, lake_with_registry(spark, data_dir), data_dir
    )
    return ingest.live_gold_table(lake).read().drop("batch")


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic metrics by hour and country."""
    lake = _run_stream_to_completion(
        live.track_hourly_traffic, Lake.temporary(spark), data_dir
    )
    return live.hourly_traffic_table(lake).read().drop("snapshot_date")


def stream_last_known_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position of each aircraft."""
    lake = _run_stream_to_completion(
        live.track_last_positions, Lake.temporary(spark), data_dir
    )
    return live.last_position_table(lake).read()


def stream_emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes in which aircraft transmitted an emergency code."""
    lake = _run_stream_to_completion(
        live.track_emergencies, Lake.temporary(spark), data_dir
    )
    return live.episode_table(lake).read().drop("n_reports")


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all registry changes and return the latest record for each aircraft."""
    lake = lake_with_registry(spark, data_dir)
    _run_stream_to_completion(
        live.apply_registry_changes, lake, data_dir, "registry_updates"
    )
    return live.live_aircraft_table(lake).read()


def _run_stream_to_completion(
    job: StreamJob, lake: Lake, data_dir: str, table_name: str = "state_vectors"
) -> Lake:
    stream_df = read_table_stream(
        lake.spark, raw_path(data_dir, table_name), RAW_TABLES[table_name]
    )
    job(stream_df, lake, StreamRunner(create_temp_dir(lake.spark))).awaitTermination()
    return lake
