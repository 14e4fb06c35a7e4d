"""Lazy transformations that derive each layer from the previous one. ``loads`` writes the results.

No step drops or duplicates a state: Bronze, Silver and Gold all have one row per state vector.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode_outer,
    lit,
    timestamp_micros,
    unix_micros,
)

from flightlake import schemas
from flightlake.errors import KeyConstraintError
from flightlake.functions.json_values import cast_json_value
from flightlake.functions.text import MISSING_AS_TEXT
from flightlake.functions.times import (
    HOUR,
    hour_label,
    period_number,
    truncate_to_second,
)
from flightlake.operators.coercion import (
    coerce_boolean,
    coerce_numeric,
    coerce_strings,
    coerce_timestamps,
    epoch_to_timestamp,
)
from flightlake.operators.columns import (
    add_missing_columns,
    normalize_names,
    existing_columns,
    select_existing,
)
from flightlake.operators.joins import lookup
from flightlake.operators.keys import dedupe_by_key, drop_null_keys
from flightlake.operators.profile import drop_constant_columns
from flightlake.schemas import ADDRESS

# Columns that may hold the source row order of a Bronze registry.
SOURCE_ORDER = ("record_no", "row_no")
# Sort key for registry updates, from oldest to newest.
UPDATE_ORDER = ("changed_at", "update_id")


def flatten_states(snapshots: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per state vector: 17 typed fields, ``server_timestamp`` and ``carry`` columns.

    Values are mapped by position. Short vectors are padded with nulls and long ones are truncated.
    """
    fields = [
        cast_json_value(f"get(vector, {position})", field.dataType).alias(field.name)
        for position, field in enumerate(schemas.STATE_VECTOR)
    ]
    return state_vectors(snapshots).select(*fields, "server_timestamp", *carry)


def state_vectors(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one row per state vector, added as the untyped ``vector`` column."""
    # For a plain explode, Spark adds a filter on `states` that parses each payload several times.
    return snapshots.withColumn("vector", explode_outer("states")).filter(
        "vector IS NOT NULL"
    )


def add_extraction_timestamp(
    df: DataFrame, timestamp: Column | datetime | None = None
) -> DataFrame:
    """Add ``extraction_timestamp`` from a column or datetime, defaulting to the query start time."""
    return df.withColumn(
        "extraction_timestamp",
        current_timestamp() if timestamp is None else lit(timestamp),
    )


def bronze_states(
    snapshots: DataFrame, timestamp: Column | datetime | None = None
) -> DataFrame:
    """Build Bronze rows with their ``response_id``. Extraction time defaults to ``fetched_at``."""
    states = flatten_states(snapshots, carry=["fetched_at", "response_id"])
    timestamped = add_extraction_timestamp(
        states, col("fetched_at") if timestamp is None else timestamp
    )
    return timestamped.selectExpr(*schemas.BRONZE_STATES.names, "response_id")


def resolve_snapshot_time(df: DataFrame) -> DataFrame:
    """Add ``snapshot_time`` in whole seconds from server time, falling back to extraction time."""
    return df.withColumn(
        "snapshot_time", truncate_to_second(coalesce(*schemas.STATE_TIMESTAMP_FIELDS))
    )


def derive_snapshot_hour(df: DataFrame) -> DataFrame:
    """Add ``snapshot_hour`` so that late-arriving rows are partitioned by their snapshot time."""
    return df.withColumn(
        "snapshot_hour", hour_label(period_number("snapshot_time", HOUR))
    )


def latest_snapshot(df: DataFrame, time_column: str = "snapshot_time") -> DataFrame:
    """Return all rows of the latest snapshot.

    The latest timestamp is collected first and applied as a literal, so predicate pushdown can skip
    older files based on their statistics.
    """
    (latest_micros,) = df.agg(unix_micros(F.max(time_column))).first()
    latest_time = timestamp_micros(lit(latest_micros).cast("long"))
    rows = df.filter(col(time_column) == latest_time)
    if (
        time_column == "snapshot_time"
        and len(existing_columns(df, schemas.STATE_TIMESTAMP_FIELDS)) == 2
    ):
        # Repeat the filter on the stored columns for pushdown when `snapshot_time` is derived.
        server_time, extraction_time = map(col, schemas.STATE_TIMESTAMP_FIELDS)
        rows = rows.filter(
            (server_time >= latest_time)
            | (server_time.isNull() & (extraction_time >= latest_time))
        )
    return rows


def cast_states(bronze: DataFrame) -> DataFrame:
    """Cast each state column to its Silver type, leaving string values unchanged."""
    return (
        bronze.transform(epoch_to_timestamp, schemas.STATE_EPOCH_FIELDS)
        .transform(coerce_timestamps, schemas.STATE_TIMESTAMP_FIELDS)
        .transform(coerce_numeric, schemas.STATE_MEASURE_FIELDS)
        .transform(coerce_boolean, schemas.STATE_BOOLEAN_FIELDS)
        .transform(coerce_strings, schemas.STATE_STRING_FIELDS)
    )


def silver_states(bronze: DataFrame) -> DataFrame:
    """Cast states to their Silver types and add ``snapshot_time`` and ``snapshot_hour``."""
    return derive_snapshot_hour(resolve_snapshot_time(cast_states(bronze)))


def dedupe_registry(registry: DataFrame) -> DataFrame:
    """Deduplicate a Bronze registry, keeping the first row in source order per non-null address."""
    order_columns = existing_columns(registry, SOURCE_ORDER)
    if not order_columns or ADDRESS not in registry.columns:
        raise KeyConstraintError(
            f"a registry needs {ADDRESS} and one of {SOURCE_ORDER}"
        )
    return dedupe_by_key(drop_null_keys(registry, ADDRESS), ADDRESS, order_columns)


def cast_registry_entries(entries: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select and cast the eight Silver registry columns (null if missing), keeping ``carry``."""
    names = schemas.SILVER_AIRCRAFT.names
    return (
        add_missing_columns(entries, schemas.ENTRY_FIELDS)
        .selectExpr(*names, *carry)
        .transform(coerce_strings, names)
        .transform(coerce_timestamps, ["built"], to="date")
    )


def silver_aircraft(registry: DataFrame, *, prune: bool = False) -> DataFrame:
    """Build the registry with unique, non-null addresses. ``prune`` drops constant columns."""
    aircraft = cast_registry_entries(
        dedupe_registry(normalize_names(registry, "snake"))
    )
    return drop_constant_columns(aircraft, protect=[ADDRESS]) if prune else aircraft


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest typed registry update per non-null address, with its ID and timestamp."""
    latest = dedupe_by_key(
        drop_null_keys(updates, ADDRESS), ADDRESS, UPDATE_ORDER, keep="last"
    )
    return cast_registry_entries(latest, carry=["update_id", "changed_at"])


def prepare_for_gold(silver: DataFrame) -> DataFrame:
    """Cast identifiers to strings, nullifying leftover ``nan``, and snapshot time to a timestamp."""
    cleaned = coerce_strings(silver, schemas.STATE_STRING_FIELDS, MISSING_AS_TEXT)
    return coerce_timestamps(cleaned, ["snapshot_time"])


def enrich_states(states: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Left join states to the registry on an exact address match.

    Registry columns whose names collide with state columns get the suffix ``_meta``.
    """
    state_columns = states.columns
    column_mapping = {
        name: f"{name}_meta" if name in state_columns else name
        for name in aircraft.columns
        if name != ADDRESS
    }
    registry = coerce_strings(aircraft, [ADDRESS]).withColumnsRenamed(column_mapping)
    enriched = lookup(coerce_strings(states, [ADDRESS]), registry, ADDRESS)
    return select_existing(enriched, [*state_columns, *column_mapping.values()])


def select_gold_columns(enriched: DataFrame, layout: str = "standard") -> DataFrame:
    """Select the columns of a layout in ``GOLD_LAYOUTS``. The ``all`` layout keeps every column."""
    if layout not in schemas.GOLD_LAYOUTS:
        raise ValueError(
            f"unknown layout {layout!r}; choose from {list(schemas.GOLD_LAYOUTS)}"
        )
    return (
        enriched
        if layout == "all"
        else select_existing(enriched, schemas.GOLD_LAYOUTS[layout])
    )


def gold_states(
    silver: DataFrame, aircraft: DataFrame, layout: str = "standard"
) -> DataFrame:
    """Enrich every Silver state with its aircraft's attributes."""
    enriched = enrich_states(
        prepare_for_gold(silver), select_gold_columns(aircraft, layout)
    )
    return select_gold_columns(enriched, layout)
