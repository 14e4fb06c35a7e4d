"""Load steps that write the five main tables and export Gold, orchestrated by ``runs``."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, timestamp_micros

from flightlake import schemas
from flightlake.operators.columns import normalize_names, rename_positional
from flightlake.operators.gates import require_unique_key, require_non_empty
from flightlake.operators.joins import fits_broadcast, lookup
from flightlake.operators.merge import merge_insert_new
from flightlake.plans import layers
from flightlake.plans.lake import HOURLY_PARTITION_COLUMNS, STORED_BRONZE_STATES, Lake
from flightlake.session import run_concurrently
from flightlake.sources.exports import export_csv, export_parquet
from flightlake.sources.layout import is_clustered
from flightlake.sources.storage import cached, materialize
from flightlake.sources.tables import create_empty_df

log = logging.getLogger(__name__)

# A Bronze state is identified by its address (null-safe comparison) and snapshot time.
STATE_MERGE_CONDITION = (
    "source.icao24 <=> target.icao24 AND source.snapshot_time = target.snapshot_time"
)
RESPONSE_MERGE_CONDITION = "source.response_id = target.response_id"
# Up to this many days, writing one file per day per join task is cheaper than a second shuffle.
_SMALL_REBUILD_DAYS = 16


def load_bronze_registry(lake: Lake, registry: DataFrame) -> None:
    """Overwrite the Bronze registry with a downloaded registry."""
    lake.bronze_aircraft.replace(
        require_non_empty(normalize_names(registry, "snake"), "the registry download")
    )


def load_silver_registry(lake: Lake, bronze: DataFrame | None = None) -> None:
    """Overwrite the Silver registry with a cleaned Bronze registry, by default the lake's own."""
    aircraft = layers.silver_aircraft(
        lake.bronze_aircraft.read() if bronze is None else bronze
    )
    lake.silver_aircraft.replace(
        require_unique_key(aircraft, schemas.ADDRESS, "the cleaned registry")
    )


def load_snapshots(
    lake: Lake, snapshots: DataFrame, *, skip_stored: bool = True
) -> None:
    """Append states from parsed responses to Bronze and record any unreadable responses."""
    load_states = load_new_states if skip_stored else load_bronze_states
    with cached(snapshots):
        record_unreadable_responses(lake, snapshots)
        load_states(lake, layers.bronze_states(snapshots))


def find_unloaded_responses(lake: Lake, responses: DataFrame) -> tuple[DataFrame, int]:
    """Return the responses not in ``Lake.loaded_responses`` and the count of those already loaded.

    Only IDs and fetch times are compared. Files older than the first new response are then skipped.
    """
    if not lake.loaded_responses.exists():
        return responses, 0
    join_key = struct("response_id", "fetched_at").alias("identity")
    incoming = responses.select(join_key)
    loaded = lake.loaded_responses.read().select(join_key)
    loaded_flags = loaded.distinct().withColumn("is_loaded", lit(True))
    load_status = materialize(
        incoming.distinct().join(loaded_flags, "identity", "left")
    )
    n_loaded, cutoff_micros = load_status.selectExpr(
        "count(is_loaded)",
        "unix_micros(min(identity.fetched_at) FILTER (WHERE is_loaded IS NULL))",
    ).first()
    is_before_cutoff = col("fetched_at") < timestamp_micros(
        lit(cutoff_micros).cast("long")
    )
    recent = responses.filter(~is_before_cutoff | isnull("fetched_at")).select(
        "*", join_key
    )
    unloaded = lookup(
        recent, load_status.filter("is_loaded IS NULL"), "identity", "inner"
    )
    return unloaded.select(*responses.columns), n_loaded


def record_unreadable_responses(lake: Lake, snapshots: DataFrame) -> None:
    """Record each failed or corrupt response once in ``Lake.unreadable_responses``."""
    table = lake.unreadable_responses
    unreadable = snapshots.filter("status IN ('failed', 'corrupt')").selectExpr(
        *table.schema.names
    )
    if not (table.exists() and unreadable.isEmpty()):
        merge_insert_new(unreadable, table, RESPONSE_MERGE_CONDITION)


def load_bronze_states(lake: Lake, states: DataFrame) -> None:
    """Append states to Bronze without checking for duplicates."""
    lake.bronze_states.append(
        register_pending_load(lake, require_non_empty(states, "the batch of states"))
    )


def load_new_states(lake: Lake, states: DataFrame) -> None:
    """Insert states that are not already in Bronze, scanning only the affected hourly partitions."""
    batch = register_pending_load(
        lake, require_non_empty(states, "the batch of states")
    )
    merge_insert_new(
        batch, lake.bronze_states, STATE_MERGE_CONDITION, same_partition=True
    )


def load_bronze_history(lake: Lake, bronze: DataFrame) -> None:
    """Backfill Bronze from an external history. A time-ordered initial load needs no shuffle."""
    if lake.bronze_states.exists():
        load_new_states(lake, bronze)
    else:
        batch = register_pending_load(lake, bronze)
        lake.bronze_states.append(
            batch, clustered=is_clustered(batch, HOURLY_PARTITION_COLUMNS)
        )


def register_pending_load(lake: Lake, states: DataFrame) -> DataFrame:
    """Apply ``prepare_bronze_load`` and mark the hours as pending. Call before writing Bronze."""
    batch = prepare_bronze_load(states)
    if lake.pending_hours.exists():
        lake.pending_hours.append(batch.select(*HOURLY_PARTITION_COLUMNS).distinct())
    return batch


def prepare_bronze_load(states: DataFrame) -> DataFrame:
    """Convert states to the stored Bronze format and assign a new ``load_id``.

    If the expected field names are missing, exactly 17 fields are required and named by position.
    """
    fields = schemas.STATE_VECTOR.names
    states = normalize_names(states, "dots")
    if not set(fields) <= set(states.columns):
        metadata_columns = STORED_BRONZE_STATES.names[len(fields) :]
        states = rename_positional(states, fields, keep=metadata_columns, exact=True)
    if "response_id" not in states.columns:
        states = states.withColumn("response_id", lit(None).cast("long"))
    return (
        states.withColumn("load_id", lit(uuid.uuid4().hex))
        .transform(layers.resolve_snapshot_time)
        .transform(layers.derive_snapshot_hour)
    )


def load_silver_states(lake: Lake, bronze: DataFrame) -> None:
    """Append states from an external Bronze history to Silver.

    Their ``load_id`` is set to null so that ``refine_states`` preserves them.
    """
    batch = prepare_bronze_load(require_non_empty(bronze, "the Bronze history"))
    states = layers.cast_states(batch).withColumn("load_id", lit(None).cast("string"))
    lake.silver_states.append(
        states, clustered=is_clustered(states, HOURLY_PARTITION_COLUMNS)
    )


def refine_pending(lake: Lake) -> None:
    """Sync Silver incrementally, reading only the hourly partitions written since the last sync."""
    pending = lake.pending_hours
    hours = (
        lake.bronze_states.partitions_of(pending.read()) if pending.exists() else None
    )
    if hours != [] or not lake.silver_states.exists():
        refine_states(lake, hours if lake.silver_states.exists() else None)
        pending.replace(create_empty_df(lake.spark, pending.schema))


def refine_states(lake: Lake, hours: Sequence[str] | None = None) -> None:
    """Sync Silver states with Bronze for the given hours, or for all hours as a full repair.

    Changes are detected by comparing row counts per hour and load in both tables. Loads missing
    from Silver are appended, regardless of which run wrote them. A partition is recomputed only
    if an existing load's row count differs, after a correction or a partial write.
    """
    if hours is None:
        bronze = lake.bronze_states.read()
        hours = lake.bronze_states.partitions()
    else:
        bronze = lake.bronze_states.read_partitions(hours)
    silver = lake.silver_states
    if not set(hours) & set(silver.partitions()):
        silver.append(layers.cast_states(bronze), clustered=True)
        return

    refined = silver.read_partitions(hours).filter("load_id IS NOT NULL")
    with cached(_find_mismatched_loads(bronze, refined)) as mismatches:
        stale_hours = silver.partitions_of(mismatches.filter("in_silver > 0"))
        incomplete_hours = set(silver.partitions_of(mismatches)) - set(stale_hours)
        log.info(
            "Silver lacks loads in %d hours; %d hours are stale",
            len(incomplete_hours),
            len(stale_hours),
        )
        if incomplete_hours:
            load_key = struct("snapshot_hour", "load_id").alias("load")
            candidates = lake.bronze_states.read_partitions(incomplete_hours).select(
                "*", load_key
            )
            rows = lookup(candidates, mismatches.select(load_key), "load", "inner")
            silver.append(layers.cast_states(rows), clustered=True)
    if stale_hours:
        rows = layers.cast_states(lake.bronze_states.read_partitions(stale_hours))
        external_rows = silver.read_partitions(stale_hours).filter("load_id IS NULL")
        silver.replace_partitions(
            rows.select(*external_rows.columns).union(external_rows), clustered=True
        )


def _find_mismatched_loads(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the (hour, load) pairs whose row counts differ, at most one row per stored file."""
    load_keys = ["snapshot_hour", "load_id"]
    return (
        bronze.selectExpr(*load_keys, "1 AS in_bronze", "0 AS in_silver")
        .union(silver.selectExpr(*load_keys, "0", "1"))
        .groupBy(*load_keys)
        .agg(
            F.sum("in_bronze").alias("in_bronze"), F.sum("in_silver").alias("in_silver")
        )
        .filter("in_bronze != in_silver")
    )


def rebuild_gold(lake: Lake, layout: str = "standard") -> None:
    """Fully rebuild Gold from the stored Silver tables, since a new registry affects old rows."""
    states = require_non_empty(lake.silver_states.read(), "the Silver history")
    days = set(map(_day_of, lake.silver_states.partitions()))
    _write_gold(
        lake,
        states,
        len(days),
        layout,
        partial(lake.gold_states.replace_days, days=days),
    )


def rebuild_gold_days(lake: Lake, days: Sequence[str]) -> None:
    """Rebuild ``days`` in Gold's current layout. All other days must already match the registry."""
    if hours := [
        hour for hour in lake.silver_states.partitions() if _day_of(hour) in days
    ]:
        layout = schemas.infer_gold_layout(lake.gold_states.read().columns)
        states = lake.silver_states.read_partitions(hours)
        _write_gold(
            lake, states, len(days), layout, lake.gold_states.replace_partitions
        )


def _write_gold(
    lake: Lake, states: DataFrame, n_days: int, layout: str, write: Callable[..., None]
) -> None:
    """Write states enriched with the Silver registry, and save that registry in ``gold_aircraft``."""
    aircraft = require_non_empty(lake.silver_aircraft.read(), "the Silver registry")

    def enrich_and_write() -> None:
        can_broadcast = fits_broadcast(aircraft)
        registry = aircraft if can_broadcast else _referenced_aircraft(aircraft, states)
        gold = layers.gold_states(states.drop("load_id"), registry, layout)
        write(
            gold,
            clustered=can_broadcast
            or n_days <= _SMALL_REBUILD_DAYS
            or fits_broadcast(registry),
        )

    if not lake.gold_states.exists():
        run_concurrently(
            lake.spark, enrich_and_write, partial(lake.gold_aircraft.replace, aircraft)
        )
        return
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in aircraft.schema
    }
    lake.gold_aircraft.append(
        lake.spark.range(1, numPartitions=1).withColumns(null_columns)
    )
    enrich_and_write()
    lake.gold_aircraft.replace(aircraft)


def _referenced_aircraft(aircraft: DataFrame, states: DataFrame) -> DataFrame:
    """Return the registry records referenced by the states.

    This subset is often small enough to broadcast even when the full registry is not.
    """
    addresses = states.select(schemas.ADDRESS).distinct()
    return materialize(aircraft.join(addresses, schemas.ADDRESS, "left_semi"))


def _day_of(hour: str) -> str:
    return hour.rpartition("-")[0] or hour


def export_gold(
    lake: Lake,
    formats: Sequence[str] = ("csv", "parquet"),
    csv_compression: str = "gzip",
) -> None:
    """Overwrite the exports of the stored Gold table.

    With ``csv_compression="none"``, the CSV export uses more storage than all layers combined.
    """
    gold = lake.gold_states.read()
    exporters = {
        "csv": partial(export_csv, compression=csv_compression),
        "parquet": export_parquet,
    }
    exports = [
        partial(exporters[name], gold, lake.export_path(name)) for name in formats
    ]
    run_concurrently(lake.spark, *exports)
