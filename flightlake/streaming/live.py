"""Streaming jobs that maintain current-state tables.

Any batch can update any aircraft, so per-aircraft tables are change logs: batches append changes,
readers select the latest records, and ``compact_logs`` periodically removes superseded ones.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    rank,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from flightlake import schemas
from flightlake.analytics import flights
from flightlake.analytics.measures import (
    filter_with_address,
    hour_number,
    max_of,
    mean_of,
    n_rows,
    status_counts,
)
from flightlake.errors import LakeError
from flightlake.functions.geo import has_position
from flightlake.functions.times import date_of_day, hour_label
from flightlake.operators.keys import dedupe_by_key
from flightlake.operators.merge import (
    merge_partitions,
    merge_insert_new,
    null_safe_match_predicate,
)
from flightlake.plans import layers
from flightlake.plans.lake import Lake
from flightlake.schemas import (
    ADDRESS,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    build_schema,
)
from flightlake.sources.storage import cached, join_path
from flightlake.sources.tables import ChangeLog, AtomicSwapTable, Table
from flightlake.streaming.runner import StreamRunner

HOURLY_TRAFFIC_SCHEMA = build_schema(
    snapshot_hour=STRING,
    origin_country=STRING,
    n_rows=LONG,
    airborne=LONG,
    grounded=LONG,
    mean_velocity=DOUBLE,
    max_baro_altitude=DOUBLE,
)
LAST_POSITION_SCHEMA = build_schema(
    icao24=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    n_rows=LONG,
)
EMERGENCY_REPORT_SCHEMA = build_schema(
    icao24=STRING, squawk=STRING, snapshot_time=TIMESTAMP
)
EMERGENCY_EPISODE_SCHEMA = build_schema(
    icao24=STRING,
    squawk=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    n_snapshots=LONG,
)
LIVE_AIRCRAFT_SCHEMA = build_schema(
    schemas.SILVER_AIRCRAFT, update_id=LONG, changed_at=TIMESTAMP
)

_REPORT_MATCH_CONDITION = null_safe_match_predicate(*EMERGENCY_REPORT_SCHEMA.names)


def hourly_traffic_table(lake: Lake) -> Table:
    """Return the table of traffic metrics per hour and country, partitioned by date."""
    schema = build_schema(HOURLY_TRAFFIC_SCHEMA, snapshot_date=DATE)
    path = join_path(lake.gold_root, "hourly_traffic")
    return Table(lake.spark, path, schema, ("snapshot_date",))


def track_hourly_traffic(
    states: DataFrame, lake: Lake, run: StreamRunner
) -> StreamingQuery:
    """Upsert metrics into ``hourly_traffic_table``. Late records update their event-time hour."""
    hourly_metrics = (
        layers.resolve_snapshot_time(states)
        .groupBy(hour_number(), "origin_country")
        .agg(*status_counts(), mean_of("velocity"), max_of("baro_altitude"))
        .withColumn("snapshot_hour", hour_label("hour"))
        .withColumn("snapshot_date", date_of_day(floor(col("hour") / 24)))
        .drop("hour")
    )
    write_batch = _make_upsert_writer(
        hourly_traffic_table(lake), ["snapshot_hour", "origin_country"]
    )
    return run.start(hourly_metrics, write_batch, mode="update")


def last_position_table(lake: Lake) -> ChangeLog:
    """Return the change log of each aircraft's last known position."""
    changes = AtomicSwapTable.at(
        lake.spark, join_path(lake.gold_root, "position_log"), LAST_POSITION_SCHEMA
    )
    return ChangeLog(
        changes, partial(_get_latest_per_aircraft, order=["last_seen", "n_rows"])
    )


def track_last_positions(
    states: DataFrame, lake: Lake, run: StreamRunner
) -> StreamingQuery:
    """Keep ``last_position_table`` up to date. Late records never overwrite a newer position."""
    position_struct = struct(
        col("snapshot_time").alias("last_seen"), "latitude", "longitude"
    )
    positions = (
        layers.resolve_snapshot_time(filter_with_address(states).filter(has_position()))
        .groupBy(ADDRESS)
        .agg(
            F.min("snapshot_time").alias("first_seen"),
            F.max(position_struct).alias("latest"),
            n_rows(),
        )
        .select(ADDRESS, "first_seen", "latest.*", "n_rows")
    )
    change_log = last_position_table(lake).changes
    return run.start(
        positions, lambda batch_df, _: change_log.append(batch_df), mode="update"
    )


def episode_table(lake: Lake) -> ChangeLog:
    """Return the change log of emergency episodes, including ongoing ones.

    Rows are versioned by ``n_reports``, the aircraft's total report count.
    """
    schema = build_schema(EMERGENCY_EPISODE_SCHEMA, n_reports=LONG)
    changes = AtomicSwapTable.at(
        lake.spark, join_path(lake.gold_root, "episode_log"), schema
    )
    version_rank = rank().over(Window.partitionBy(ADDRESS).orderBy(desc("n_reports")))

    def get_current_episodes(episodes: DataFrame) -> DataFrame:
        return (
            episodes.withColumn("age", version_rank)
            .filter("age = 1")
            .drop("age")
            .distinct()
        )

    return ChangeLog(changes, get_current_episodes)


def get_emergency_report_table(lake: Lake) -> Table:
    """Return the table of distinct emergency reports, in ``Lake.address_buckets`` partitions."""
    path = join_path(lake.silver_root, "emergency_reports")
    table = Table(
        lake.spark,
        path,
        build_schema(EMERGENCY_REPORT_SCHEMA, bucket=STRING),
        ("bucket",),
    )
    if not all(
        bucket.endswith(f"-of-{lake.address_buckets}") for bucket in table.partitions()
    ):
        raise LakeError(
            f"{path} was not written with {lake.address_buckets} address buckets"
        )
    return table


def track_emergencies(
    states: DataFrame, lake: Lake, run: StreamRunner
) -> StreamingQuery:
    """Keep ``episode_table`` up to date.

    A late report can merge two episodes or duplicate a timestamp within one, so the distinct
    reports are also stored and used to recompute the episodes of each aircraft in a batch.
    """
    report_table = get_emergency_report_table(lake)
    num_buckets = lake.address_buckets
    bucket = format_string(f"%d-of-{num_buckets}", pmod(xxhash64(ADDRESS), num_buckets))
    n_reports = F.sum("n_snapshots").over(Window.partitionBy(ADDRESS))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.distinct().withColumn("bucket", bucket)) as batch_reports:
            merge_insert_new(
                batch_reports,
                report_table,
                _REPORT_MATCH_CONDITION,
                same_partition=True,
            )
            stored_reports = report_table.read_partitions(
                report_table.partitions_of(batch_reports)
            )
            affected_reports = stored_reports.join(
                batch_reports.select(ADDRESS).distinct(), ADDRESS, "left_semi"
            )
            episodes = flights.emergency_episodes(affected_reports).withColumn(
                "n_reports", n_reports
            )
            episode_table(lake).changes.append(episodes)

    return run.start(
        flights.emergency_reports(layers.resolve_snapshot_time(states)), write_batch
    )


def live_aircraft_table(lake: Lake) -> ChangeLog:
    """Return the change log of the Silver registry, with update metadata on each record."""
    path = join_path(lake.silver_root, "aircraft_log")
    changes = AtomicSwapTable.at(lake.spark, path, LIVE_AIRCRAFT_SCHEMA)
    return ChangeLog(
        changes, partial(_get_latest_per_aircraft, order=layers.UPDATE_ORDER)
    )


def apply_registry_changes(
    updates: DataFrame, lake: Lake, run: StreamRunner
) -> StreamingQuery:
    """Apply updates to ``live_aircraft_table``, seeding it from the Silver registry on first run.

    The latest change takes precedence, so stale or redelivered updates have no effect.
    """
    change_log = live_aircraft_table(lake).changes
    if not change_log.exists():
        null_update_columns = dict.fromkeys(layers.UPDATE_ORDER, lit(None))
        change_log.append(lake.silver_aircraft.read().withColumns(null_update_columns))
    return run.start(
        updates, lambda batch_df, _: change_log.append(layers.latest_updates(batch_df))
    )


def compact_logs(lake: Lake) -> None:
    """Remove superseded rows from the per-aircraft change logs. Their streams must be stopped."""
    for get_table in (last_position_table, episode_table, live_aircraft_table):
        get_table(lake).compact()


def _get_latest_per_aircraft(changes: DataFrame, order: Sequence[str]) -> DataFrame:
    return dedupe_by_key(changes, ADDRESS, order, keep="last")


def _make_upsert_writer(
    table: Table, keys: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """Build a batch writer that upserts on ``keys``. Batches must hold a full row per changed key."""
    join_condition = expr(null_safe_match_predicate(*keys))

    def upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        unchanged_df = target_df.alias("target").join(
            source_df.alias("source"), join_condition, "left_anti"
        )
        return unchanged_df.unionByName(source_df)

    return lambda batch_df, _: merge_partitions(batch_df, table, upsert)
