"""Limit Silver growth by archiving old hourly partitions in full and then downsampling them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct

from flightlake.operators.joins import lookup
from flightlake.plans.lake import HOURLY_PARTITION_COLUMNS, STORED_SILVER_STATES, Lake
from flightlake.schemas import ADDRESS
from flightlake.sources.storage import join_path, materialize
from flightlake.sources.tables import Table


def archive_table(lake: Lake) -> Table:
    """Return the full-resolution archive of the partitions that were downsampled in Silver."""
    path = join_path(lake.silver_root, "archived_states")
    return Table(lake.spark, path, STORED_SILVER_STATES, HOURLY_PARTITION_COLUMNS)


def apply_retention(lake: Lake, cut_off: str) -> None:
    """Archive and then downsample the hourly partitions before ``cut_off`` (``yyyy-MM-dd-HH``).

    Each step skips completed work, so an interrupted run can be resumed by rerunning it.
    Files in later partitions are never listed.
    """
    expired_hours = [hour for hour in lake.silver_states.partitions() if hour < cut_off]
    archive_hours(lake, expired_hours)
    _downsample_hours(lake.silver_states, expired_hours)


def archive_hours(lake: Lake, hours: list[str]) -> None:
    """Archive rows in the given partitions that are not yet archived, e.g. late-arriving loads."""
    archive = archive_table(lake)
    silver = lake.silver_states
    if not set(hours) & set(archive.partitions()):
        archive.append(silver.read_partitions(hours), clustered=True)
        return
    source = silver.read_partitions(hours)
    archived = archive.read_partitions(hours)
    load_key = struct("snapshot_hour", "load_id").alias("load")
    is_untracked = isnull("load_id")
    new_loads = materialize(
        source.filter(~is_untracked)
        .select(load_key)
        .subtract(archived.select(load_key))
    )
    candidates = silver.read_partitions(
        silver.partitions_of(new_loads.select("load.*"))
    )
    tracked_rows = lookup(
        candidates.select("*", load_key), new_loads, "load", "inner"
    ).drop("load")
    # Rows without a load_id can only be identified by comparing all column values.
    untracked_rows = source.filter(is_untracked).exceptAll(
        archived.filter(is_untracked)
    )
    archive.append(tracked_rows.unionByName(untracked_rows))


def _downsample_hours(silver: Table, hours: list[str]) -> None:
    """Keep the latest snapshot per address and hour, skipping partitions with nothing to drop."""

    def read_with_key(partitions: list[str]) -> DataFrame:
        return silver.read_partitions(partitions).withColumn(
            "visit", struct("snapshot_hour", ADDRESS)
        )

    time_aggs = F.min("snapshot_time").alias("earliest"), F.max("snapshot_time").alias(
        "latest"
    )
    time_bounds = materialize(read_with_key(hours).groupBy("visit").agg(*time_aggs))
    if hours_to_rewrite := silver.partitions_of(
        time_bounds.filter("earliest < latest").select("visit.*")
    ):
        latest_times = time_bounds.select("visit", "latest")
        latest_states = lookup(
            read_with_key(hours_to_rewrite),
            latest_times,
            "visit",
            "inner",
            "snapshot_time = latest",
        )
        silver.replace_partitions(latest_states)
