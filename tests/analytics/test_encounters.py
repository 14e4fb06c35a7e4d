"""Tests that the grid-based encounter search matches a brute-force pairwise comparison."""

import itertools
import math
import random

import pytest

from flightlake.analytics.encounters import close_encounters
from flightlake.functions.geo import EARTH_RADIUS_KM
from tests.comparison import assert_rows_equal
from tests.made_up import at, state, create_states_df


def make_clustered_aircraft() -> list[dict]:
    """Generate states within a few kilometres of the North Pole, the antimeridian and (0, 0)."""
    rng = random.Random(0)

    def jitter(centre: float) -> float:
        return centre + rng.uniform(-0.04, 0.04)

    position_samplers = [
        lambda: (90 - rng.uniform(0, 0.04), rng.uniform(-180, 180)),
        lambda: (jitter(-35), (jitter(180) + 180) % 360 - 180),
        lambda: (jitter(0), jitter(0)),
    ]
    return [
        state(
            rng.choice(
                ["000001", f"{rng.randrange(80):06x}", f"{rng.randrange(80):06X}"]
            ),
            rng.choice([0, 300]),
            on_ground=False,
            baro_altitude=float(rng.randrange(-300, 700, 50)),
            **dict(zip(["latitude", "longitude"], rng.choice(position_samplers)())),
        )
        for _ in range(900)
    ]


def distance_km(first: dict, second: dict) -> float:
    def to_unit_vector(row: dict) -> tuple:
        lat = math.radians(row["latitude"])
        lon = math.radians(row["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(
            min(math.dist(to_unit_vector(first), to_unit_vector(second)) / 2, 1)
        )
    )


@pytest.mark.parametrize("tile_points", [3, 1_000])
def test_finds_each_close_pair_once_with_min_distance(any_spark, tile_points):
    rows = make_clustered_aircraft()
    min_distances = {}
    for first, second in itertools.permutations(rows, 2):
        if (
            first["server_timestamp"] == second["server_timestamp"]
            and first["icao24"] < second["icao24"]
            and abs(first["baro_altitude"] - second["baro_altitude"]) <= 150
            and (km := distance_km(first, second)) <= 2
        ):
            pair = first["server_timestamp"], first["icao24"], second["icao24"]
            min_distances[pair] = min(km, min_distances.get(pair, km))

    assert len(min_distances) > 1_000
    actual = close_encounters(
        create_states_df(any_spark, rows + rows[:50]), tile_points=tile_points
    )
    assert_rows_equal(actual, [(*pair, km) for pair, km in min_distances.items()])


def test_skips_comparisons_between_points_of_same_aircraft(spark):
    """A self-join on the skewed address would require 40 billion comparisons."""
    airborne = {
        "on_ground": False,
        "baro_altitude": 900.0,
        "latitude": 0.0,
        "longitude": 0.0,
    }
    columns = ["icao24", "snapshot_time", *airborne]
    other_aircraft_df = create_states_df(spark, [state("abc001", **airborne)]).select(
        *columns
    )
    skewed_df = spark.range(200_000).selectExpr(
        "'000001'", f"timestamp'{at(0)}'", "false", "900D", "id * 1e-9", "0D"
    )
    assert_rows_equal(
        close_encounters(other_aircraft_df.union(skewed_df)),
        [(at(0), "000001", "abc001", 0.0)],
    )
