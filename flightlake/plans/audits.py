"""Audit reports for a stored lake: changes made by a run and reconciliation across layers."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, array_min, lit

from flightlake import schemas
from flightlake.analytics import quality, traffic
from flightlake.analytics.measures import (
    hour_number,
    filter_joinable_states,
    sum_counts,
)
from flightlake.functions.numbers import finite_or_null
from flightlake.functions.text import nullify_tokens
from flightlake.functions.times import hour_label
from flightlake.operators.keys import key_audit, key_coverage
from flightlake.operators.profile import (
    classify_columns,
    cross_join_reports,
    union_reports,
    table_counts,
)
from flightlake.plans import layers
from flightlake.plans.lake import Lake
from flightlake.schemas import ADDRESS
from flightlake.session import run_concurrently
from flightlake.sources.tables import Table, create_empty_df, read_table

Reports = dict[str, DataFrame]


def audit_silver(lake: Lake) -> Reports:
    """Write the pre-enrichment data quality reports and traffic metrics."""
    raw_registry = lake.bronze_aircraft.read()
    aircraft = lake.silver_aircraft.read()
    states = lake.silver_states.read()
    key_audits = {
        "before": key_audit(raw_registry, ADDRESS),
        "after": key_audit(aircraft, ADDRESS),
    }
    deduped_registry = layers.dedupe_registry(raw_registry).drop(*layers.SOURCE_ORDER)
    return _publish_reports(
        lake,
        registry_keys=union_reports("stage", key_audits),
        registry_columns=classify_columns(deduped_registry, protect=[ADDRESS]),
        state_columns=classify_columns(states, schemas.STATE_PRUNE_CANDIDATES),
        key_coverage=key_coverage(filter_joinable_states(states), aircraft, ADDRESS),
        traffic=traffic.traffic_figures(states),
    )


def audit_gold(lake: Lake) -> Reports:
    """Write the enrichment coverage report."""
    return _publish_reports(
        lake, enrichment=quality.enrichment_coverage(lake.gold_states.read())
    )


def summarize(lake: Lake, reports: Reports) -> DataFrame:
    """Write a one-row summary of both audits and the row counts read back from the exports."""
    key_audits = reports["registry_keys"]
    summary = cross_join_reports(
        key_audits.filter("stage = 'before'").selectExpr(
            "n_rows AS registry_rows", "null_keys", "surplus_rows"
        ),
        key_audits.filter("stage = 'after'").selectExpr("n_rows AS silver_aircraft"),
        reports["traffic"].selectExpr(
            "n_rows AS state_rows",
            "airborne",
            "grounded",
            "without_position",
            "mean_velocity",
            "top_country",
        ),
        reports["key_coverage"].selectExpr(
            "in_states AS aircraft_seen", "states_only AS aircraft_unmatched"
        ),
        reports["enrichment"].selectExpr("enriched AS enriched_rows"),
        lake.read_export("csv").selectExpr("count(*) AS csv_rows"),
        lake.read_export("parquet").selectExpr("count(*) AS parquet_rows"),
    )
    return _publish_reports(lake, summary=summary)["summary"]


def table_inventory(lake: Lake) -> DataFrame:
    """Count rows, distinct addresses and columns for each of the five main tables that exists."""
    tables = {
        "bronze_aircraft": lake.bronze_aircraft,
        "silver_aircraft": lake.silver_aircraft,
        "bronze_states": lake.bronze_states,
        "silver_states": lake.silver_states,
        "gold_states": lake.gold_states,
    }
    existing = {
        name: table for name, table in tables.items() if table.exists()
    } or tables
    counts = {
        name: table_counts(table.read(), ADDRESS) for name, table in existing.items()
    }
    return union_reports("table_name", counts)


def reconcile(lake: Lake) -> DataFrame:
    """Return hourly state counts per layer, with ``in_step`` true where all three layers match.

    Also compares a checksum of addresses, times and positions to detect corrections that have not
    been propagated downstream.
    """
    position = [finite_or_null("latitude"), finite_or_null("longitude")]
    checksum = F.hash(nullify_tokens(ADDRESS), "snapshot_time", *position).cast(
        "decimal(10, 0)"
    )
    tables = {
        "bronze": lake.bronze_states,
        "silver": lake.silver_states,
        "gold": lake.gold_states,
    }
    hourly_totals = [
        _sum_by_hour(
            _read_states_or_empty(table),
            {f"{layer}_rows": lit(1), f"{layer}_sum": checksum},
        )
        for layer, table in tables.items()
    ]
    layer_totals = array(*[array(f"{layer}_rows", f"{layer}_sum") for layer in tables])
    return _combine_hourly_totals(hourly_totals).select(
        "snapshot_hour",
        *[f"{layer}_rows" for layer in tables],
        (array_min(layer_totals) == array_max(layer_totals)).alias("in_step"),
    )


def capture_run_baseline(lake: Lake, incoming: DataFrame) -> DataFrame:
    """Return the pre-run hourly counts of Gold and incoming states for ``audit_run_changes``."""
    states = layers.resolve_snapshot_time(incoming)
    gold = _gold_by_hour(lake, "rows_before", "enriched_before")
    return gold.unionByName(
        _sum_by_hour(states, {"rows_offered": lit(1)}), allowMissingColumns=True
    )


def audit_run_changes(lake: Lake, baseline: DataFrame) -> DataFrame:
    """Return hourly counts of added and skipped rows, and enriched rows before and after a run."""
    return _combine_hourly_totals(
        [baseline, _gold_by_hour(lake, "gold_rows", "enriched_after")]
    ).selectExpr(
        "snapshot_hour",
        "rows_before",
        "gold_rows - rows_before AS rows_added",
        "rows_offered - (gold_rows - rows_before) AS rows_skipped",
        "gold_rows",
        "enriched_before",
        "enriched_after",
    )


def _publish_reports(lake: Lake, **reports: DataFrame) -> Reports:
    """Write each report under its name and return the reports read back from storage."""
    writes = [
        partial(lake.report(name).replace, report) for name, report in reports.items()
    ]
    run_concurrently(lake.spark, *writes)
    return {
        name: read_table(lake.spark, lake.report(name).path, report.schema)
        for name, report in reports.items()
    }


def _read_states_or_empty(table: Table) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else create_empty_df(table.spark, schemas.gold_schema("compact"))
    )


def _gold_by_hour(lake: Lake, rows_alias: str, enriched_alias: str) -> DataFrame:
    measures = {rows_alias: lit(1), enriched_alias: quality.is_enriched().cast("int")}
    return _sum_by_hour(_read_states_or_empty(lake.gold_states), measures)


def _sum_by_hour(states: DataFrame, measures: dict[str, Column]) -> DataFrame:
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return states.groupBy(hour_number()).agg(*sums)


def _combine_hourly_totals(hourly_totals: Sequence[DataFrame]) -> DataFrame:
    """Combine the columns of all inputs into one row per hour, filling missing totals with zero."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), hourly_totals
    )
    label = hour_label("hour").alias("snapshot_hour")
    return combined.groupBy("hour").agg(
        label, *sum_counts(*combined.drop("hour").columns)
    )
