"""Tests for bronze, silver and gold layer transformations on edge-case input."""

import pytest
from pyspark.sql.functions import lit

from flightlake import schemas
from flightlake.errors import KeyConstraintError
from flightlake.plans import layers
from tests.comparison import assert_rows_equal, get_single_row
from tests.made_up import START_EPOCH, at, create_df, registry, state, create_states_df


def test_silver_states_casts_string_columns(spark):
    row = {
        "time_position": f"{START_EPOCH}.0",
        "velocity": "n/a",
        "latitude": "50.25",
        "on_ground": "True",
        "squawk": "0123",
        "server_timestamp": "NaT",
        "extraction_timestamp": "2024-02-29 00:59:59.75",
    }
    raw_df = create_df(
        spark, schemas.build_schema(**dict.fromkeys(row, schemas.STRING)), [row]
    )
    assert get_single_row(layers.silver_states(raw_df)) == {
        "time_position": at(0),
        "velocity": None,
        "latitude": 50.25,
        "on_ground": True,
        "squawk": "0123",
        "server_timestamp": None,
        "extraction_timestamp": at(3_599.75),
        "snapshot_time": at(3_599),
        "snapshot_hour": "2024-02-29-00",
    }


def test_extraction_timestamp_is_constant_within_batch(spark):
    batch_df = spark.range(100, numPartitions=4).drop("id")
    assert layers.add_extraction_timestamp(batch_df).distinct().count() == 1
    assert_rows_equal(
        layers.add_extraction_timestamp(batch_df, at(5)).distinct(), [(at(5),)]
    )


def test_latest_snapshot_uses_snapshot_time_not_ingestion_order(spark):
    rows = [
        state("late", 0, extraction_timestamp=at(9_000)),
        state("early in the second", 60.1),
        state(None, server_timestamp=None, extraction_timestamp=at(60.9)),
    ]
    latest_df = layers.latest_snapshot(create_states_df(spark, rows))
    assert_rows_equal(latest_df.select("icao24"), [("early in the second",), (None,)])


def test_silver_aircraft_normalizes_names_and_conforms_to_schema(spark):
    schema = (
        "row_no int, ` ICAO24 ` string, Model string, `Seat Count` int, Engines int"
    )
    aircraft_df = layers.silver_aircraft(
        create_df(spark, schema, [(1, "a", "Swift", 9, 2)])
    )
    assert aircraft_df.schema.simpleString() == schemas.SILVER_AIRCRAFT.simpleString()
    assert_rows_equal(aircraft_df, [("a", None, None, "Swift", None, None, None, "2")])


def test_pruning_preserves_icao24_column(spark):
    single_row_df = registry(spark, {"icao24": "a", "model": "Swift"})
    assert layers.silver_aircraft(single_row_df, prune=True).columns == ["icao24"]


def test_registry_deduplication_requires_ordering_column(spark):
    with pytest.raises(KeyConstraintError):
        layers.silver_aircraft(registry(spark).drop("row_no"))


def test_enrich_states_suffixes_conflicting_columns_and_never_matches_null_keys(
    any_spark,
):
    states_df = create_df(
        any_spark, "owner string, icao24 int", [("own", 1), ("own", None), ("own", 2)]
    )
    registry_df = create_df(
        any_spark, "icao24 string, owner string", [("1", "listed"), (None, "nobody")]
    )
    enriched_df = layers.enrich_states(states_df, registry_df)
    assert enriched_df.columns == ["owner", "icao24", "owner_meta"]
    assert_rows_equal(
        enriched_df, [("own", "1", "listed"), ("own", None, None), ("own", "2", None)]
    )


def test_nan_icao24_is_not_enriched_even_if_in_registry(spark):
    states_df = layers.silver_states(
        create_states_df(spark, [state("nan"), state("NAN1")])
    )
    registry_df = registry(spark, {"icao24": "nan"}, {"icao24": "NAN1"}).withColumn(
        "model", lit("M")
    )
    gold_df = layers.gold_states(states_df, layers.silver_aircraft(registry_df))
    assert_rows_equal(gold_df.select("icao24", "model"), [(None, None), ("NAN1", "M")])


def test_select_gold_columns_rejects_unknown_layout(spark):
    with pytest.raises(ValueError, match="compact"):
        layers.select_gold_columns(spark.range(1), "wide")
