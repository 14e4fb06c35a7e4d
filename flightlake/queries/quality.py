"""Data quality audits of landed responses, the state history and registry coverage."""

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas
from flightlake.analytics import quality
from flightlake.analytics.measures import filter_joinable_states
from flightlake.operators import keys, profile
from flightlake.plans import layers
from flightlake.queries import inputs
from flightlake.schemas import ADDRESS
from flightlake.sources.raw import raw_path, read_raw
from flightlake.sources.snapshots import scan_snapshots


def snapshot_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed response's status and its well-formed and malformed vector counts."""
    return quality.response_audit(
        scan_snapshots(spark, raw_path(data_dir, "snapshot_responses"))
    )


def state_field_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, null, uncastable and valid landed values for each state field."""
    return quality.field_rejects(
        scan_snapshots(spark, raw_path(data_dir, "snapshot_responses"))
    )


def batch_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the all-null columns in each load batch."""
    return quality.batch_empty_columns(read_raw(spark, data_dir, "state_vectors"))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cardinality of the registry and state columns that are candidates for pruning."""
    entries = layers.dedupe_registry(read_raw(spark, data_dir, "aircraft_registry"))
    states = read_raw(spark, data_dir, "state_vectors")
    reports = {
        "aircraft_registry": profile.column_cardinality(
            entries, schemas.REGISTRY_PRUNE_CANDIDATES
        ),
        "state_vectors": profile.column_cardinality(
            states, schemas.STATE_PRUNE_CANDIDATES
        ),
    }
    return profile.union_reports("table_name", reports)


def states_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in each column of the Silver states."""
    return profile.null_profile(
        layers.silver_states(read_raw(spark, data_dir, "state_vectors"))
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct addresses and columns in the Silver states and registry."""
    tables = {
        "silver_states": layers.silver_states(
            read_raw(spark, data_dir, "state_vectors")
        ),
        "silver_aircraft": inputs.read_aircraft(spark, data_dir),
    }
    counts = {name: profile.table_counts(df, ADDRESS) for name, df in tables.items()}
    return profile.union_reports("table_name", counts)


def flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each boolean state column."""
    values = profile.distinct_values(
        inputs.read_states(spark, data_dir), schemas.STATE_BOOLEAN_FIELDS
    )
    return values.selectExpr("column_name", "coalesce(value, 'null') AS flag_value")


def position_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states with and without a valid position."""
    return quality.position_completeness(inputs.read_states(spark, data_dir))


def callsign_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, empty and missing callsigns."""
    return quality.callsign_quality(inputs.read_states(spark, data_dir))


def shared_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that report multiple positions at the same time."""
    return quality.shared_address_conflicts(inputs.read_states(spark, data_dir))


def hourly_quality_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness, registry coverage and ingestion latency per hour."""
    registry = read_raw(spark, data_dir, "aircraft_registry")
    return quality.hourly_quality(inputs.read_states(spark, data_dir), registry)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many observed aircraft have a matching registry entry."""
    return keys.key_coverage(*_read_states_and_registry(spark, data_dir), ADDRESS)


def matched_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed aircraft that have a matching registry entry."""
    return keys.matched_keys(*_read_states_and_registry(spark, data_dir), ADDRESS)


def unmatched_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed aircraft that are missing from the registry."""
    return keys.unmatched_keys(*_read_states_and_registry(spark, data_dir), ADDRESS)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many Gold rows are enriched with at least one registry attribute."""
    return quality.enrichment_coverage(
        inputs.read_sightings(spark, data_dir), weight="sightings"
    )


def _read_states_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    states = filter_joinable_states(read_raw(spark, data_dir, "state_vectors"))
    return states, read_raw(spark, data_dir, "aircraft_registry")
