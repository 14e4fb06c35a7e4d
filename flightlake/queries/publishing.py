"""Queries for validation, retention and publishing of stored states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightlake.plans import layers, quarantine, retention
from flightlake.plans.dashboard import Dashboard
from flightlake.plans.lake import Lake
from flightlake.queries import inputs
from flightlake.schemas import SILVER_STATES
from flightlake.sources.raw import read_raw
from flightlake.sources.tables import Table

# Expected star schema contents, excluding surrogate keys, whose values are unspecified.
HOURLY_FACTS_SQL = """
SELECT
    snapshot_hour, CAST(left(snapshot_hour, 10) AS DATE) AS snapshot_date,
    icao24, manufacturername, model, typecode, built, owner, engines, origin_country,
    count(*) AS n_rows,
    count(*) FILTER (NOT on_ground) AS airborne,
    count(*) FILTER (on_ground) AS grounded,
    count(velocity) AS n_velocity,
    coalesce(sum(velocity), 0) AS sum_velocity
FROM gold
GROUP BY ALL
"""


def states_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Silver states labeled as accepted or quarantined, with any failed checks."""
    lake = Lake.temporary(spark)
    states = read_raw(spark, data_dir, "state_vectors")
    quarantine.validate_states(lake, layers.silver_states(states))
    accepted = _read_with_label("accepted", quarantine.accepted_table(lake))
    quarantined = _read_with_label("quarantine", quarantine.quarantine_table(lake))
    combined = accepted.unionByName(quarantined, allowMissingColumns=True)
    return combined.select("stored_in", "failed_checks", *SILVER_STATES.names)


def silver_history_retention(
    spark: SparkSession, data_dir: str, cut_off: str = "2024-03-01-00"
) -> DataFrame:
    """Archive and downsample partitions before ``cut_off``; return Silver and its archive."""
    lake = Lake.temporary(spark)
    states = read_raw(spark, data_dir, "state_vectors")
    lake.silver_states.append(
        layers.silver_states(states).withColumn("load_id", lit(None))
    )
    retention.apply_retention(lake, cut_off)
    archive = _read_with_label("archive", retention.archive_table(lake))
    combined = _read_with_label("silver", lake.silver_states).unionByName(archive)
    return combined.select("stored_in", *SILVER_STATES.names)


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Gold as hourly facts and join them to the hour, aircraft and country dimensions."""
    dashboard = Dashboard(inputs.lake_with_gold(spark, data_dir))
    dashboard.publish()
    return dashboard.read()


def _read_with_label(name: str, table: Table) -> DataFrame:
    return table.read().withColumn("stored_in", lit(name))
