"""Streaming jobs that ingest rows into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from flightlake import schemas
from flightlake.analytics.measures import filter_with_address
from flightlake.functions.geo import has_position
from flightlake.operators.merge import merge_insert_new, null_safe_match_predicate
from flightlake.plans import layers, loads
from flightlake.plans.lake import HOURLY_PARTITION_COLUMNS, Lake
from flightlake.schemas import DOUBLE, TIMESTAMP, STRING, build_schema
from flightlake.sources.snapshots import parse_responses
from flightlake.sources.storage import cached, join_path
from flightlake.sources.tables import Table
from flightlake.streaming.runner import StreamRunner

POSITION_SCHEMA = build_schema(
    icao24=STRING, snapshot_time=TIMESTAMP, latitude=DOUBLE, longitude=DOUBLE
)
_POSITION_MATCH_CONDITION = null_safe_match_predicate(*POSITION_SCHEMA.names)


def ingest_stream(
    responses: DataFrame, lake: Lake, run: StreamRunner
) -> StreamingQuery:
    """Ingest each response into Bronze and Silver once. Unreadable ones are recorded and skipped.

    Responses are deduplicated by id, so the stream can take over a lake loaded by scheduled jobs.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(parse_responses(batch_df).drop("payload")) as snapshots:
            loads.record_unreadable_responses(lake, snapshots)
            bronze_df = loads.prepare_bronze_load(layers.bronze_states(snapshots))
            merge_insert_new(
                bronze_df,
                lake.bronze_states,
                loads.RESPONSE_MERGE_CONDITION,
                same_partition=True,
            )
            loads.refine_states(lake, lake.bronze_states.partitions_of(bronze_df))

    return run.start(responses, write_batch)


def positions_table(lake: Lake) -> Table:
    """Return the table of deduplicated aircraft positions."""
    schema = build_schema(POSITION_SCHEMA, snapshot_hour=STRING)
    return Table(
        lake.spark,
        join_path(lake.silver_root, "positions"),
        schema,
        HOURLY_PARTITION_COLUMNS,
    )


def filter_replays(states: DataFrame, lake: Lake, run: StreamRunner) -> StreamingQuery:
    """Append new positions to ``positions_table``, dropping duplicates however late they arrive."""
    positions = (
        filter_with_address(states)
        .filter(has_position())
        .transform(layers.resolve_snapshot_time)
        .select(*POSITION_SCHEMA.names)
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        deduped_df = layers.derive_snapshot_hour(batch_df.distinct())
        merge_insert_new(
            deduped_df,
            positions_table(lake),
            _POSITION_MATCH_CONDITION,
            same_partition=True,
        )

    return run.start(positions, write_batch)


def live_gold_table(lake: Lake) -> Table:
    """Return the table of compact Gold rows, enriched with the registry as of processing time."""
    schema = build_schema(schemas.gold_schema("compact"), batch=STRING)
    return Table(
        lake.spark, join_path(lake.gold_root, "live_states"), schema, ("batch",)
    )


def enrich_stream(states: DataFrame, lake: Lake, run: StreamRunner) -> StreamingQuery:
    """Enrich Bronze states with the current Silver registry and write them to ``live_gold_table``.

    Each batch gets its own partition, keyed by the checkpointed query id and the batch id, so a
    retried batch overwrites only its own output and never that of another stream.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        gold_df = layers.gold_states(batch_df, lake.silver_aircraft.read(), "compact")
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        output_df = gold_df.withColumn(
            "batch", lit("-".join([query_id, str(batch_id)]))
        )
        live_gold_table(lake).replace_partitions(output_df, clustered=True)

    return run.start(layers.silver_states(states), write_batch)
