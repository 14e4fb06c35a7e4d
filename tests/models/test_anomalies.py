"""Test that anomalies injected into a synthetic fleet are flagged with the expected reason."""

import random

from pyspark.sql.functions import col, pmod, when, xxhash64

from flightlake.models.anomalies import score_flights
from flightlake.queries import inputs
from tests.comparison import assert_rows_equal
from tests.made_up import INF, NAN, create_df, state, create_states_df

# Typical speed and altitude per aircraft type.
AIRCRAFT_PROFILES = {"PROP": (60, 1_500), "JET": (240, 11_000)}
# Aircraft address -> (field overrides for one state vector, expected anomaly reason).
INJECTED_ANOMALIES = {
    "PROP0": ({"velocity": 240.0}, "max_velocity"),
    "PROP1": (
        {"baro_altitude": 11_000.0, "geo_altitude": 11_050.0},
        "max_baro_altitude",
    ),
    "JET0": ({"latitude": 40.0}, "max_jump_km"),
    "JET1": ({"geo_altitude": 2_000.0}, "max_altitude_gap"),
    "JET3": ({"velocity": 5.0}, "max_slowness"),
    "JET2": (
        {"velocity": NAN, "latitude": None, "longitude": 999.0, "geo_altitude": INF},
        None,
    ),
}


def make_flight(address: str, speed: float, altitude: float) -> list[dict]:
    """Build state rows for a one-hour flight along the equator that crosses the antimeridian."""
    rows = [
        state(
            address,
            seconds,
            on_ground=False,
            velocity=speed,
            baro_altitude=altitude,
            geo_altitude=altitude + 50,
            latitude=0.0,
            longitude=(359 + speed * seconds / 111_195) % 360 - 180,
        )
        for seconds in range(0, 3_600, 300)
    ]
    rows[5] |= INJECTED_ANOMALIES.get(address, ({},))[0]
    return rows


def test_flags_only_flights_anomalous_for_their_aircraft_type(any_spark):
    rng = random.Random(0)
    fleet = [
        (f"{typecode}{index}", typecode)
        for typecode in AIRCRAFT_PROFILES
        for index in range(30)
    ]
    rows = [
        row
        for address, typecode in [*fleet, ("unregistered", "JET")]
        for row in make_flight(
            address,
            *[value * rng.uniform(0.9, 1.1) for value in AIRCRAFT_PROFILES[typecode]],
        )
    ]
    types_df = create_df(any_spark, "icao24 string, typecode string", fleet)
    scored_df = score_flights(create_states_df(any_spark, rows + rows[::7]), types_df)

    assert_rows_equal(scored_df.groupBy("n_snapshots").count(), [(12, len(fleet) + 1)])
    expected = [
        (address, reason)
        for address, (_, reason) in INJECTED_ANOMALIES.items()
        if reason
    ]
    assert_rows_equal(
        scored_df.filter("is_anomalous").select("icao24", "reason"), expected
    )


def test_detects_anomalies_regardless_of_peer_group_size(spark):
    group_sizes = {"FEW": 5, "SOME": 19, "MORE": 20, "JET": 60}
    rng = random.Random(0)
    fleet = [
        (f"{typecode}-{index}", typecode)
        for typecode, size in group_sizes.items()
        for index in range(size)
    ]
    rows = []
    for address, typecode in fleet:
        profile = AIRCRAFT_PROFILES.get(typecode, AIRCRAFT_PROFILES["PROP"])
        flight_rows = make_flight(
            address, *[value * rng.uniform(0.9, 1.1) for value in profile]
        )
        if address == "JET-0":
            flight_rows = [row | {"longitude": 0.0} for row in flight_rows]
        elif address.endswith("-0"):
            flight_rows[5] |= {"velocity": 240.0}
        rows += flight_rows
    types_df = create_df(spark, "icao24 string, typecode string", fleet)
    flagged_df = score_flights(create_states_df(spark, rows), types_df).filter(
        "is_anomalous"
    )
    reasons = dict.fromkeys(group_sizes, "max_velocity") | {"JET": "lag_km"}
    expected = [
        (f"{typecode}-0", size, reasons[typecode])
        for typecode, size in group_sizes.items()
    ]
    assert_rows_equal(flagged_df.select("icao24", "n_peers", "reason"), expected)


def test_detects_anomalies_injected_into_sample_with_high_recall_and_precision(
    spark, sample_dir
):
    states_df = inputs.read_states(spark, sample_dir)
    aircraft_df = inputs.read_aircraft(spark, sample_dir)
    hash_bucket = pmod(xxhash64("icao24"), 30)
    injected_df = states_df.withColumns(
        {
            "latitude": when(hash_bucket == 0, 1.0).otherwise(col("latitude")),
            "longitude": when(hash_bucket == 0, 1.0).otherwise(col("longitude")),
            "velocity": when(hash_bucket == 1, 5.0).otherwise(col("velocity")),
        }
    )
    baseline_df = score_flights(states_df, aircraft_df).filter(
        "NOT is_anomalous AND n_snapshots >= 12"
    )
    rescored_df = score_flights(injected_df, aircraft_df).join(
        baseline_df, ["icao24", "leg_no"], "left_semi"
    )
    flights = rescored_df.select(
        "is_anomalous", (hash_bucket < 2).alias("is_planted")
    ).collect()
    true_positives = sum(row.is_anomalous and row.is_planted for row in flights)
    assert true_positives >= 0.8 * sum(row.is_planted for row in flights) > 0
    assert true_positives >= 0.9 * sum(row.is_anomalous for row in flights)
