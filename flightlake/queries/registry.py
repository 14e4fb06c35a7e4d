"""Queries for aircraft registry audits, version history and fleet reports."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.analytics import fleet, history, identity
from flightlake.operators import coercion, keys, profile
from flightlake.operators.columns import NAMING_STYLES, normalized_name, select_existing
from flightlake.plans import layers, maintenance
from flightlake.plans.lake import Lake
from flightlake.queries import inputs
from flightlake.schemas import ADDRESS, REGISTRY_PRUNE_CANDIDATES
from flightlake.sources.raw import raw_path, read_raw
from flightlake.sources.registry import header_names, scan_registry


def registry_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header name in the registry download, normalized in every naming style."""
    normalized_names = {
        f"{style}_name": normalized_name("raw_name", style) for style in NAMING_STYLES
    }
    return header_names(read_raw(spark, data_dir, "registry_csv")).withColumns(
        normalized_names
    )


def registry_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and duplicate addresses before and after cleaning."""
    registry = read_raw(spark, data_dir, "aircraft_registry")
    stages = {"before": registry, "after": layers.dedupe_registry(registry)}
    audits = {stage: keys.key_audit(df, ADDRESS) for stage, df in stages.items()}
    return profile.union_reports("stage", audits)


def registry_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registry rows with a duplicate address, sorted by address."""
    registry = read_raw(spark, data_dir, "aircraft_registry")
    return keys.find_duplicate_key_rows(registry, ADDRESS, then_by=["row_no"])


def registry_column_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty and constant registry columns and return each column's classification."""
    target = Lake.temporary(spark).silver_table("pruned_aircraft")
    return maintenance.prune_registry(
        read_raw(spark, data_dir, "aircraft_registry"), target
    )


def drop_all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry by address and drop all-null columns."""
    entries = layers.dedupe_registry(read_raw(spark, data_dir, "aircraft_registry"))
    return profile.drop_all_null_columns(entries, protect=[ADDRESS])


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry by address and keep the non-constant candidate columns."""
    entries = layers.dedupe_registry(read_raw(spark, data_dir, "aircraft_registry"))
    candidates = select_existing(entries, REGISTRY_PRUNE_CANDIDATES)
    return profile.drop_constant_columns(candidates, protect=[ADDRESS])


def registry_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each aircraft's equipment flags, numeric engine count and expiry date from strings."""
    return fleet.parse_equipment(read_raw(spark, data_dir, "aircraft_registry"))


def format_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the Silver registry's dates as strings for sinks that have no date type."""
    return coercion.format_temporal(inputs.read_aircraft(spark, data_dir), "yyyy-MM-dd")


def registry_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the registry against the latest download to find added, removed and changed entries."""
    download = scan_registry(spark, raw_path(data_dir, "registry_csv"))
    return history.diff_registries(
        read_raw(spark, data_dir, "aircraft_registry"), download
    )


def registry_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each registry entry with its validity period (SCD Type 2)."""
    updates = read_raw(spark, data_dir, "registry_updates")
    table = Lake.temporary(spark).silver_table("aircraft_versions")
    table.replace(
        history.version_history(inputs.read_aircraft(spark, data_dir), updates)
    )
    return table.read()


def states_as_of_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each state with the registration, model and owner as of its snapshot time."""
    fields = ("registration", "model", "owner")
    enriched = history.enrich_as_of(
        inputs.read_states(spark, data_dir),
        inputs.read_aircraft(spark, data_dir),
        read_raw(spark, data_dir, "registry_updates"),
        fields,
    )
    return enriched.select(ADDRESS, "snapshot_time", "update_id", *fields)


def airframe_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each address to the group of addresses that belong to the same airframe."""
    return identity.airframe_groups(read_raw(spark, data_dir, "aircraft_registry"))


def owner_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each owner name variant to its canonical company name."""
    return identity.match_owners(inputs.read_aircraft(spark, data_dir))


def manufacturer_model_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flight activity, speed and altitude by manufacturer and model."""
    return fleet.model_profile(
        inputs.read_states(spark, data_dir), inputs.read_aircraft(spark, data_dir)
    )


def fleet_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize registered and active aircraft by decade of manufacture."""
    return fleet.age_profile(
        inputs.read_states(spark, data_dir), inputs.read_aircraft(spark, data_dir)
    )


def owner_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each owner's fleet size, fleet activity and most common model."""
    return fleet.owner_activity(
        inputs.read_states(spark, data_dir), inputs.read_aircraft(spark, data_dir)
    )


def company_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet activity by canonical owner name, so each company is counted once."""
    aircraft = identity.with_canonical_owners(inputs.read_aircraft(spark, data_dir))
    return fleet.owner_activity(inputs.read_states(spark, data_dir), aircraft)
