"""Maintenance operations between runs: backfills, corrections, registry updates, compaction.

After modifying Bronze states, call ``loads.refine_pending`` to propagate the changes to Silver.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, struct

from flightlake import schemas
from flightlake.operators.coercion import coerce_numeric
from flightlake.operators.columns import existing_columns
from flightlake.operators.joins import lookup
from flightlake.operators.merge import merge_insert_new, merge_upsert
from flightlake.operators.profile import prune_columns, classify_columns
from flightlake.plans import layers, loads
from flightlake.plans.lake import Lake
from flightlake.schemas import ADDRESS
from flightlake.sources.storage import materialize
from flightlake.sources.tables import Table

AIRCRAFT_MERGE_CONDITION = "source.icao24 = target.icao24"
# Well below the output file size of a large partition, so those partitions are never compacted.
SMALL_FILE_BYTES = 4 * 1024 * 1024


def insert_backfill(lake: Lake, backfill: DataFrame) -> None:
    """Insert backfill states that are missing from Bronze, leaving existing rows unchanged."""
    pending_load = loads.register_pending_load(lake, backfill)
    merge_insert_new(
        pending_load,
        lake.bronze_states,
        loads.STATE_MERGE_CONDITION,
        same_partition=True,
    )


def apply_corrections(lake: Lake, backfill: DataFrame) -> None:
    """Upsert corrected and new states into Bronze.

    If multiple corrections match one target row, all go to ``Lake.ambiguous_states`` instead.
    """
    merge_upsert(
        loads.register_pending_load(lake, backfill),
        lake.bronze_states,
        loads.STATE_MERGE_CONDITION,
        same_partition=True,
        ambiguous=lake.ambiguous_states,
    )


def dedupe_replays(bronze: DataFrame) -> DataFrame:
    """Deduplicate states, returning each one's earliest ``extraction_timestamp`` and copy count.

    Rows are duplicates only if the snapshot time and all 17 fields match, so distinct aircraft that
    share an address are preserved.
    """
    return (
        coerce_numeric(bronze, schemas.STATE_MEASURE_FIELDS)
        .transform(layers.resolve_snapshot_time)
        .groupBy(*schemas.STATE_VECTOR.names, "snapshot_time")
        .agg(
            F.min("extraction_timestamp").alias("extraction_timestamp"),
            count("*").alias("n_copies"),
        )
    )


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> list[str]:
    """Compact partitions fragmented into small files by appends, and return their names.

    The data is unchanged. Partitions are selected from the table's file listing alone.
    """
    fragmented = (
        table.files()
        .groupBy(*table.partition_by)
        .agg(count("*").alias("files"), avg("length").alias("mean_bytes"))
        .filter(f"files > 1 AND mean_bytes < {small_file_bytes}")
    )
    if partitions := table.partitions_of(fragmented):
        table.replace_partitions(table.read_partitions(partitions))
    return partitions


def update_registry(lake: Lake, updates: DataFrame) -> None:
    """Upsert the latest update for each aircraft into the Silver registry."""
    entries = layers.latest_updates(updates).drop(*layers.UPDATE_ORDER)
    merge_upsert(entries, lake.silver_aircraft, AIRCRAFT_MERGE_CONDITION)


def refresh_gold(lake: Lake) -> DataFrame:
    """Rebuild daily Gold partitions with stale registry data and return the affected aircraft.

    The Gold layout is preserved. The Silver registry is compared with the version Gold was built
    from, so this also picks up earlier updates that were never propagated to Gold.
    """
    stale_states = _find_stale_states(lake)
    days = lake.gold_states.partitions_of(stale_states)
    fields = existing_columns(stale_states, schemas.ENTRY_FIELDS)
    old_entries = (
        stale_states.filter(col(ADDRESS).isNotNull())
        .groupBy(ADDRESS, *fields)
        .count()
        .select(ADDRESS, col("count").alias("n_rows"), struct(*fields).alias("old"))
    )
    affected = materialize(
        old_entries.join(lake.silver_aircraft.read(), ADDRESS, "left")
        .filter(col("old") != struct(*fields))
        .selectExpr(
            ADDRESS,
            "n_rows",
            "old.model AS old_model",
            "model AS new_model",
            "old.owner AS old_owner",
            "owner AS new_owner",
        )
    )
    loads.rebuild_gold_days(lake, days)
    return affected


def _find_stale_states(lake: Lake) -> DataFrame:
    """Return Gold rows whose registry entry changed, or all rows after a partial Gold write."""
    gold = lake.gold_states.read()
    gold_registry = lake.gold_aircraft
    if (
        not gold_registry.exists()
        or not gold_registry.read().filter(isnull(ADDRESS)).isEmpty()
    ):
        return gold
    entries = gold_registry.read().union(lake.silver_aircraft.read())
    version_counts = entries.groupBy(
        ADDRESS, *existing_columns(gold, schemas.ENTRY_FIELDS)
    ).count()
    changed_keys = materialize(
        version_counts.filter("count = 1").select(ADDRESS).distinct()
    )
    return lookup(gold, changed_keys, ADDRESS, "inner")


def prune_registry(
    registry: DataFrame,
    target: Table,
    candidates: Iterable[str] = schemas.REGISTRY_FIELDS,
    protect: Sequence[str] = (ADDRESS,),
) -> DataFrame:
    """Write the deduplicated registry without empty or constant columns; return a column report."""
    entries = layers.dedupe_registry(registry).drop(*layers.SOURCE_ORDER)
    column_report = materialize(classify_columns(entries, candidates, protect))
    target.replace(prune_columns(entries, column_report))
    return column_report
