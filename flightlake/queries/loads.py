"""Queries for individual load, merge, scan and export steps."""

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas
from flightlake.plans import layers, loads, maintenance
from flightlake.plans.lake import Lake
from flightlake.queries import inputs
from flightlake.sources.raw import raw_path, read_raw
from flightlake.sources.registry import scan_registry
from flightlake.sources.snapshots import scan_snapshots


def registry_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest registry download into Bronze and return the result."""
    lake = Lake.temporary(spark)
    loads.load_bronze_registry(
        lake, scan_registry(spark, raw_path(data_dir, "registry_csv"))
    )
    return lake.bronze_aircraft.read()


def registry_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the Bronze registry, load it into Silver and return the result."""
    lake = Lake.temporary(spark)
    loads.load_silver_registry(lake, read_raw(spark, data_dir, "aircraft_registry"))
    return lake.silver_aircraft.read()


def states_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed responses and return the Bronze states."""
    lake = Lake.temporary(spark)
    snapshots = scan_snapshots(spark, raw_path(data_dir, "snapshot_responses"))
    loads.load_snapshots(lake, snapshots.drop("payload"), skip_stored=False)
    return _read_bronze_history(lake)


def states_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the Bronze history and return the Silver states."""
    return inputs.lake_with_silver_history(spark, data_dir).read_hours()


def silver_hour_range_scan(
    spark: SparkSession,
    data_dir: str,
    first_hour: str | None = "2024-02-29-18",
    last_hour: str | None = "2024-03-01-05",
) -> DataFrame:
    """Read a range of hourly partitions from the Silver history."""
    return inputs.lake_with_silver_history(spark, data_dir).read_hours(
        first_hour, last_hour
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze states from the latest snapshot, representing current air traffic."""
    return layers.latest_snapshot(inputs.read_states(spark, data_dir))


def gold_states_rebuild(
    spark: SparkSession, data_dir: str, layout: str = "standard"
) -> DataFrame:
    """Rebuild Gold from the Silver history and registry and return the result."""
    return inputs.lake_with_gold(spark, data_dir, layout).gold_states.read()


def gold_registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply registry updates and return the aircraft whose Gold rows changed."""
    lake = inputs.lake_with_gold(spark, data_dir)
    maintenance.update_registry(lake, read_raw(spark, data_dir, "registry_updates"))
    return maintenance.refresh_gold(lake)


def gold_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Gold to CSV and read it back."""
    lake = inputs.lake_with_gold(spark, data_dir)
    loads.export_gold(lake, ("csv",), csv_compression="none")
    return lake.read_export("csv")


def gold_export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Gold to Parquet and read it back."""
    lake = inputs.lake_with_gold(spark, data_dir)
    loads.export_gold(lake, ("parquet",))
    return lake.read_export("parquet")


def states_merge_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the backfill as an insert-only merge and return the Bronze history."""
    lake = inputs.lake_with_bronze_history(spark, data_dir)
    maintenance.insert_backfill(lake, read_raw(spark, data_dir, "state_backfill"))
    return _read_bronze_history(lake)


def states_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backfill, including corrections, and return the Bronze history."""
    lake = inputs.lake_with_bronze_history(spark, data_dir)
    maintenance.apply_corrections(lake, read_raw(spark, data_dir, "state_backfill"))
    return _read_bronze_history(lake)


def silver_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate Bronze corrections to the affected partitions and return the Silver history."""
    lake = inputs.lake_with_bronze_history(spark, data_dir)
    loads.refine_pending(lake)
    maintenance.apply_corrections(lake, read_raw(spark, data_dir, "state_backfill"))
    loads.refine_pending(lake)
    return lake.read_hours()


def states_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state history with duplicates from replayed snapshots removed."""
    table = Lake.temporary(spark).silver_table("states_without_replays")
    table.replace(
        maintenance.dedupe_replays(read_raw(spark, data_dir, "state_vectors"))
    )
    return table.read()


def registry_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest update for each aircraft and return the Silver registry."""
    lake = inputs.lake_with_registry(spark, data_dir)
    maintenance.update_registry(lake, read_raw(spark, data_dir, "registry_updates"))
    return lake.silver_aircraft.read()


def _read_bronze_history(lake: Lake) -> DataFrame:
    return lake.bronze_states.read().selectExpr(*schemas.BRONZE_STATES.names)
