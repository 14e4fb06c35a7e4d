"""Raw input tables for the named queries, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas
from flightlake.sources.storage import join_path

RAW_TABLES = {
    "state_vectors": schemas.BRONZE_STATES,
    "state_backfill": schemas.BRONZE_STATES,
    "snapshot_responses": schemas.RESPONSES,
    "aircraft_registry": schemas.STORED_REGISTRY,
    "registry_csv": schemas.REGISTRY_RECORDS,
    "registry_updates": schemas.REGISTRY_UPDATES,
}


def raw_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table, which may be a single file or a directory."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[table_name]).parquet(
        raw_path(data_dir, table_name)
    )
