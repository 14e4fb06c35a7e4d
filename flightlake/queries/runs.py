"""Queries for end-to-end pipeline runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlake.plans import audits, runs
from flightlake.plans.lake import Lake
from flightlake.queries import inputs
from flightlake.sources.raw import read_raw

SECOND_RUN_FROM = datetime(2024, 3, 2, 6, tzinfo=UTC)


def lake_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled pipeline on an empty lake and return Gold with all columns."""
    lake = Lake.temporary(spark)
    runs.run_pipeline(lake, *inputs.landing_paths(data_dir))
    return lake.gold_states.read()


def lake_audited_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audited pipeline on an empty lake and return its summary metrics."""
    return runs.run_audited(Lake.temporary(spark), *inputs.landing_paths(data_dir))


def lake_compact_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bulk pipeline on a lake with existing Bronze history and return compact Gold."""
    lake = inputs.lake_with_bronze_history(spark, data_dir)
    runs.run_compact(lake, *inputs.landing_paths(data_dir))
    return lake.gold_states.read()


def lake_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a populated lake and report rows added, skipped and enriched per hour."""
    lake = inputs.lake_with_all_layers(spark, data_dir)
    return runs.run_incremental(lake, *inputs.landing_paths(data_dir))


def lake_resume_after_stop(
    spark: SparkSession, data_dir: str, second_run_from: datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Return the sizes of all five tables after two runs, stopping and resuming the second."""
    lake = Lake.temporary(spark)
    _, registry = inputs.landing_paths(data_dir)
    responses = read_raw(spark, data_dir, "snapshot_responses")
    in_second_run = col("fetched_at") >= second_run_from

    runs.run_pipeline(lake, responses.filter(~in_second_run), registry)
    runs.run_pipeline(
        lake, responses.filter(in_second_run), registry, stop_after="bronze_states"
    )
    runs.run_pipeline(lake, responses.filter(in_second_run), registry)
    return audits.table_inventory(lake)
