"""Data quality reports on completeness and validity, from landed responses through to Gold."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    transform,
    unhex,
    unix_micros,
    when,
)

from flightlake import schemas
from flightlake.analytics.measures import (
    filter_with_address,
    hour_number,
    n_rows,
    sum_counts,
)
from flightlake.functions.geo import has_position
from flightlake.functions.json_values import cast_json_value
from flightlake.functions.numbers import is_finite, percentage
from flightlake.functions.text import nullify_tokens
from flightlake.functions.times import hour_label
from flightlake.operators.coercion import coerce_numeric
from flightlake.operators.profile import empty_columns_by_group
from flightlake.plans.layers import state_vectors
from flightlake.schemas import ADDRESS


def response_audit(snapshots: DataFrame) -> DataFrame:
    """Report each landed response's status, total/short/long vector counts and duplicate flag."""
    expected_length = len(schemas.STATE_VECTOR)
    lengths = transform("states", array_size)
    audited = snapshots.select(
        "response_id",
        "status",
        "server_timestamp",
        array_size(lengths).cast("long").alias("n_vectors"),
        array_size(F.filter(lengths, lambda n: n < expected_length))
        .cast("long")
        .alias("n_short"),
        array_size(F.filter(lengths, lambda n: n > expected_length))
        .cast("long")
        .alias("n_long"),
    )
    # Shuffle only payload hashes, and join on the unique ID so that duplicates cause no skew.
    originals = (
        snapshots.groupBy(unhex(sha2("payload", 256)))
        .agg(F.min("response_id").alias("response_id"))
        .select("response_id", lit(True).alias("is_original"))
    )
    return (
        audited.fillna(0, ["n_vectors", "n_short", "n_long"])
        .join(originals, "response_id", "left")
        .withColumn("is_repeat", expr("status != 'failed' AND is_original IS NULL"))
        .drop("is_original")
    )


def field_rejects(snapshots: DataFrame) -> DataFrame:
    """Count absent, null, rejected (failed cast) and valid landed values per state field."""
    fields = schemas.STATE_VECTOR
    typed = [
        cast_json_value(f"get(vector, {i})", field.dataType)
        for i, field in enumerate(fields)
    ]
    # Nearly all vectors share a few null/validity patterns, so aggregate before exploding.
    patterns = (
        state_vectors(snapshots)
        .groupBy(
            transform("vector", is_variant_null).alias("nulls"),
            array(*map(isnotnull, typed)).alias("fits"),
        )
        .count()
    )
    # A zero-count row ensures that every field is reported even when the input is empty.
    zero_count_row = snapshots.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", f"array_repeat(false, {len(fields)})", "0"
    )
    return (
        patterns.union(zero_count_row)
        .select("*", posexplode("fits").alias("field_position", "is_valid"))
        .withColumn("is_null", get("nulls", "field_position"))
        .groupBy("field_position")
        .agg(
            get(lit(fields.names), "field_position").alias("field_name"),
            expr("sum(if(is_null IS NULL, count, 0)) AS n_absent"),
            expr("sum(if(is_null, count, 0)) AS n_null"),
            expr("sum(if(NOT is_null AND NOT is_valid, count, 0)) AS n_rejected"),
            expr("sum(if(is_valid, count, 0)) AS n_valid"),
        )
    )


def batch_empty_columns(bronze: DataFrame) -> DataFrame:
    """List each load batch's all-null columns, which schema inference would drop."""
    projected = bronze.selectExpr(*schemas.BRONZE_STATES.names)
    cleaned = coerce_numeric(projected, schemas.STATE_MEASURE_FIELDS)
    return empty_columns_by_group(cleaned, "extraction_timestamp")


def position_completeness(states: DataFrame) -> DataFrame:
    """Return one row counting states with and without a full position, and with no latitude."""
    return states.agg(
        n_rows(),
        count_if(has_position()).alias("with_position"),
        _count_not_matching(has_position()).alias("without_position"),
        _count_not_matching(is_finite("latitude")).alias("missing_latitude"),
    )


def callsign_quality(states: DataFrame) -> DataFrame:
    """Count valid, empty and null call signs. Values are untrimmed, so whitespace is valid."""
    callsign = col("callsign")
    return states.agg(
        n_rows(),
        count_if(callsign != "").alias("n_valid"),
        count_if(callsign == "").alias("n_empty"),
        count_if(callsign.isNull()).alias("n_null"),
    )


def is_enriched() -> Column:
    """Check if a Gold row has any non-null description field. A registry match is not enough."""
    return reduce(or_, map(isnotnull, schemas.DESCRIPTION_FIELDS))


def enrichment_coverage(gold: DataFrame, weight: str | None = None) -> DataFrame:
    """Count enriched and unenriched states. ``weight`` names an optional states-per-row column."""
    row_weight = col(weight) if weight else lit(1)
    return (
        gold.select(
            row_weight.alias("n_rows"),
            when(is_enriched(), row_weight).alias("enriched"),
        )
        .agg(*sum_counts("n_rows", "enriched"))
        .withColumns(
            {
                "not_enriched": col("n_rows") - col("enriched"),
                "enriched_pct": percentage("enriched", "n_rows"),
            }
        )
    )


def shared_address_conflicts(states: DataFrame) -> DataFrame:
    """Find addresses with multiple positions in one snapshot, which implies multiple aircraft."""
    conflict_time = when(col("positions") > 1, col("snapshot_time"))
    return (
        filter_with_address(states)
        .filter(has_position())
        .groupBy(ADDRESS, "snapshot_time")
        .agg(count_distinct("latitude", "longitude").alias("positions"))
        .groupBy(ADDRESS)
        .agg(
            count("*").alias("n_snapshots"),
            count(conflict_time).alias("n_conflicts"),
            F.max("positions").alias("max_positions"),
            F.min(conflict_time).alias("first_conflict"),
            F.max(conflict_time).alias("last_conflict"),
        )
        .filter("n_conflicts > 0")
    )


def hourly_quality(states: DataFrame, registry: DataFrame) -> DataFrame:
    """Report counts of states with missing data and the maximum ingestion delay per hour."""
    delay = unix_micros("extraction_timestamp") - unix_micros("server_timestamp")
    by_aircraft = states.groupBy(
        hour_number(), nullify_tokens(ADDRESS).alias(ADDRESS)
    ).agg(
        n_rows(),
        _count_not_matching(has_position()).alias("without_position"),
        _count_not_matching(is_finite("velocity")).alias("without_velocity"),
        _count_not_matching(col("callsign") != "").alias("without_callsign"),
        _count_not_matching(isnotnull("server_timestamp")).alias("without_server_time"),
        F.max(delay).alias("delay"),
    )
    registered_addresses = registry.select(
        ADDRESS, lit(True).alias("listed")
    ).distinct()
    completeness_checks = ("position", "velocity", "callsign", "entry", "server_time")
    return (
        by_aircraft.join(registered_addresses, ADDRESS, "left")
        .withColumn("without_entry", when(isnull("listed"), col("n_rows")))
        .groupBy("hour")
        .agg(
            hour_label("hour").alias("snapshot_hour"),
            *sum_counts(
                "n_rows", *[f"without_{check}" for check in completeness_checks]
            ),
            (F.max("delay") / 1e6).alias("max_delay_seconds"),
        )
        .drop("hour")
    )


def _count_not_matching(condition: Column) -> Column:
    return count("*") - count_if(condition)
