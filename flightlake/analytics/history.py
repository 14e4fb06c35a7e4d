"""Registry change history and point-in-time joins. Silver itself holds only current entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, isnull, max_by, struct, when

from flightlake.operators.keys import drop_null_keys
from flightlake.operators.sequences import as_of_join, build_version_history
from flightlake.plans import layers
from flightlake.schemas import ADDRESS, ENTRY_FIELDS


def diff_registries(old_registry: DataFrame, new_registry: DataFrame) -> DataFrame:
    """Return the addresses added, removed or changed between two Bronze registries.

    Entries are compared as raw text, using only the fields retained in Silver.
    """
    old, new = (
        layers.dedupe_registry(registry).select(
            ADDRESS, struct(*ENTRY_FIELDS).alias(name)
        )
        for name, registry in (("old", old_registry), ("new", new_registry))
    )
    changed_columns = [
        when(expr(f"NOT old.{name} <=> new.{name}"), name) for name in ENTRY_FIELDS
    ]
    kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        old.join(new, ADDRESS, "full")
        .filter("NOT old <=> new")
        .select(
            ADDRESS,
            kind.alias("change_kind"),
            when(kind == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )


def change_log(aircraft: DataFrame, updates: DataFrame) -> DataFrame:
    """Union initial entries with updates. Initial rows have null ``changed_at``/``update_id``."""
    changes = layers.cast_registry_entries(
        drop_null_keys(updates, ADDRESS), carry=layers.UPDATE_ORDER
    )
    return aircraft.unionByName(changes, allowMissingColumns=True)


def version_history(aircraft: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each entry. No-op updates do not create a version."""
    deduplicated = (
        change_log(aircraft, updates)
        .groupBy(ADDRESS, "changed_at")
        .agg(max_by(struct(*ENTRY_FIELDS), struct("update_id")).alias("entry"))
        .select(ADDRESS, "changed_at", "entry.*")
    )
    return build_version_history(deduplicated, ADDRESS, "changed_at", ENTRY_FIELDS)


def enrich_as_of(
    states: DataFrame,
    aircraft: DataFrame,
    updates: DataFrame,
    fields: Sequence[str] = ENTRY_FIELDS,
) -> DataFrame:
    """Enrich each state with the registry fields and ``update_id`` valid at its snapshot time."""
    return as_of_join(
        layers.prepare_for_gold(states),
        change_log(aircraft, updates).selectExpr(
            ADDRESS, *layers.UPDATE_ORDER, *fields
        ),
        ADDRESS,
        event_time="snapshot_time",
        change_time="changed_at",
        tie_break=["update_id"],
    )
