"""Validate states and quarantine invalid rows before they reach downstream analytics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, nullif, when

from flightlake.functions.geo import has_valid_coordinates
from flightlake.plans.lake import HOURLY_PARTITION_COLUMNS, Lake
from flightlake.schemas import ADDRESS, SILVER_STATES, STRING, build_schema
from flightlake.session import run_concurrently
from flightlake.sources.layout import is_clustered
from flightlake.sources.storage import join_path
from flightlake.sources.tables import Table


def accepted_table(lake: Lake) -> Table:
    """Return the table of states that pass all validation checks."""
    return Table(
        lake.spark,
        join_path(lake.silver_root, "accepted_states"),
        SILVER_STATES,
        HOURLY_PARTITION_COLUMNS,
    )


def quarantine_table(lake: Lake) -> Table:
    """Return the table of invalid states, with all original columns plus ``failed_checks``."""
    schema = build_schema(SILVER_STATES, failed_checks=STRING)
    return Table(
        lake.spark,
        join_path(lake.silver_root, "quarantined_states"),
        schema,
        HOURLY_PARTITION_COLUMNS,
    )


def failed_checks() -> Column:
    """Return the comma-separated names of the checks a Silver state fails, or null if all pass."""
    checks = {
        "address": col(ADDRESS).rlike(r"\A[0-9a-f]{6}\z"),
        "position": has_valid_coordinates()
        | (isnull("latitude") & isnull("longitude")),
        "speed": isnull("velocity") | (col("velocity") >= 0),
        "heading": isnull("true_track") | col("true_track").between(0, 360),
        "squawk": isnull("squawk") | col("squawk").rlike(r"\A[0-7]{4}\z"),
    }
    failed = [when(is_valid, None).otherwise(name) for name, is_valid in checks.items()]
    return nullif(concat_ws(",", *failed), lit(""))


def validate_states(lake: Lake, states: DataFrame) -> None:
    """Split complete hourly partitions of Silver states into the accepted and quarantine tables.

    The input partitions are overwritten in both tables, so reruns are idempotent and corrected
    states are removed from quarantine. Other partitions are unchanged.
    """
    checked_states = states.withColumn("failed_checks", failed_checks())
    hours = accepted_table(lake).partitions_of(states)
    clustered = is_clustered(states, HOURLY_PARTITION_COLUMNS)

    def overwrite_partitions(table: Table, condition: str) -> None:
        df = checked_states.filter(condition)
        existing_hours = set(table.partitions()) & set(hours)
        table.replace_partitions(df, clustered=clustered)
        if existing_hours:
            table.empty_partitions(
                existing_hours - set(table.partitions_of(df)), table.schema
            )

    run_concurrently(
        lake.spark,
        lambda: overwrite_partitions(accepted_table(lake), "failed_checks IS NULL"),
        lambda: overwrite_partitions(
            quarantine_table(lake), "failed_checks IS NOT NULL"
        ),
    )
