"""Tests for distances and grid cells, especially at the poles and the antimeridian."""

import math

from pyspark.sql.functions import get

from flightlake.functions import geo
from tests.comparison import assert_expression_results, assert_rows_equal
from tests.made_up import NAN, create_df

KM_PER_DEGREE = math.radians(geo.EARTH_RADIUS_KM)


def test_great_circle_km_returns_shortest_distance(spark):
    cases = [
        ([10, 20, 10, 20], 0.0),
        ([0, 179.5, 0, -179.5], KM_PER_DEGREE),
        ([89, 0, 89, 180], 2 * KM_PER_DEGREE),
        ([90, 0, 90, 77], 0.0),
        ([12, -94, -12, 86], 180 * KM_PER_DEGREE),
        ([0, 0, None, 0], None),
    ]
    distance = geo.great_circle_km(*[get("value", index) for index in range(4)])
    assert_expression_results(spark, "array<double>", distance, cases)


def test_grid_cell_rounds_down_and_includes_boundary_coordinates(spark):
    points = [
        (-0.1, -10.0),
        (9.99, 10.0),
        (90.0, 180.0),
        (-90.0, -180.0),
        (90.1, 0.0),
        (NAN, 0.0),
    ]
    positions_df = create_df(spark, "latitude double, longitude double", points)
    cells_df = positions_df.filter(geo.has_valid_coordinates()).select(
        *geo.grid_cell(10)
    )
    assert_rows_equal(cells_df, [(-10, -10), (0, 10), (80, 170), (-90, -180)])
