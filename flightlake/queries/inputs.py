"""Shared query inputs: raw table readers and prepopulated temporary lakes."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.analytics.fleet import aircraft_sightings
from flightlake.plans import layers, loads, runs
from flightlake.plans.lake import Lake
from flightlake.session import run_concurrently
from flightlake.sources.raw import raw_path, read_raw


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze state history and resolve ``snapshot_time``."""
    return layers.resolve_snapshot_time(read_raw(spark, data_dir, "state_vectors"))


def read_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw registry and transform it to Silver."""
    return layers.silver_aircraft(read_raw(spark, data_dir, "aircraft_registry"))


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold aggregated to one row per address, with the state count in ``sightings``."""
    return aircraft_sightings(
        read_states(spark, data_dir), read_aircraft(spark, data_dir)
    )


def landing_paths(data_dir: str) -> tuple[str, str]:
    """Return the pipeline input paths: landed responses and the latest registry download."""
    return raw_path(data_dir, "snapshot_responses"), raw_path(data_dir, "registry_csv")


def lake_with_registry(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with the Silver registry, which may be empty."""
    lake = Lake.temporary(spark)
    lake.silver_aircraft.replace(read_aircraft(spark, data_dir))
    return lake


def lake_with_bronze_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with the state history loaded into Bronze."""
    lake = Lake.temporary(spark)
    loads.load_bronze_history(lake, read_raw(spark, data_dir, "state_vectors"))
    return lake


def lake_with_silver_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with the state history loaded into Silver."""
    lake = Lake.temporary(spark)
    loads.load_silver_states(lake, read_raw(spark, data_dir, "state_vectors"))
    return lake


def lake_with_gold(
    spark: SparkSession, data_dir: str, layout: str = "standard"
) -> Lake:
    """Create a temporary lake with both Silver tables and the Gold table built from them."""
    lake = Lake.temporary(spark)
    run_concurrently(
        spark,
        lambda: loads.load_silver_registry(
            lake, read_raw(spark, data_dir, "aircraft_registry")
        ),
        lambda: loads.load_silver_states(
            lake, read_raw(spark, data_dir, "state_vectors")
        ),
    )
    loads.rebuild_gold(lake, layout)
    return lake


def lake_with_all_layers(spark: SparkSession, data_dir: str) -> Lake:
    """Create a temporary lake with all five tables loaded from the state history and registry."""
    lake = Lake.temporary(spark)
    history = [
        read_raw(spark, data_dir, name)
        for name in ("state_vectors", "aircraft_registry")
    ]
    runs.import_history(lake, *history)
    return lake
