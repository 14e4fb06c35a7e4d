"""Tests path simplification against brute force, and resampling against hand-computed values."""

import math
import random
from time import monotonic

from flightlake.analytics import tracks
from flightlake.queries import movement
from tests.comparison import assert_rows_equal
from tests.made_up import HOUR, START_EPOCH, at, state, create_states_df


def angular_distance_and_bearing(origin: tuple, target: tuple) -> tuple[float, float]:
    """Return the angular distance and initial bearing from ``origin`` to ``target``, in radians."""
    lat, lon, to_lat, to_lon = map(math.radians, (*origin, *target))
    east = math.cos(to_lat) * math.sin(to_lon - lon)
    meridian_component = math.cos(to_lat) * math.cos(to_lon - lon)
    north = math.cos(lat) * math.sin(to_lat) - math.sin(lat) * meridian_component
    up = math.sin(lat) * math.sin(to_lat) + math.cos(lat) * meridian_component
    return math.atan2(math.hypot(east, north), up), math.atan2(east, north)


def distance_to_arc_km(point: tuple, start: tuple, end: tuple) -> float:
    (point_distance, point_bearing), (arc_length, arc_bearing) = (
        angular_distance_and_bearing(start, point),
        angular_distance_and_bearing(start, end),
    )
    along_track = math.atan2(
        math.sin(point_distance) * math.cos(point_bearing - arc_bearing),
        math.cos(point_distance),
    )
    if 0 < along_track < arc_length:
        return 6371 * abs(
            math.asin(math.sin(point_distance) * math.sin(point_bearing - arc_bearing))
        )
    return 6371 * min(point_distance, angular_distance_and_bearing(end, point)[0])


def is_within_tolerance(path: list[tuple], start: int, end: int) -> bool:
    return all(
        distance_to_arc_km(point, path[start], path[end]) <= 5
        for point in path[start:end]
    )


def test_simplified_paths_use_fewest_points_within_tolerance(spark):
    rng, paths = random.Random(0), {}
    for path_index, (lat, lon) in enumerate(
        [(0, 0), (50, 178), (89.5, 10), (-30, -179.9)] * 3
    ):
        path = paths[str(path_index)] = []
        for _ in range([1, 2, 40][min(path_index, 2)]):
            lat, lon = min(lat + rng.gauss(0, 0.04), 90), lon + rng.choice(
                [0.2, 0.2, 0, -0.1]
            )
            path.append((lat, (lon + 180) % 360 - 180))
    reports = [
        state(address, 300 * step, on_ground=False, latitude=lat, longitude=lon)
        for address, path in paths.items()
        for step, (lat, lon) in enumerate(path)
    ]
    polylines = tracks.simplify_paths(create_states_df(spark, reports * 2)).collect()

    assert sorted(polyline.icao24 for polyline in polylines) == sorted(paths)
    for polyline in polylines:
        path, min_points = paths[polyline.icao24], [1]
        for end in range(1, len(path)):
            min_points.append(
                1
                + min(
                    min_points[n]
                    for n in range(end)
                    if is_within_tolerance(path, n, end)
                )
            )
        vertex_indices = [(time - START_EPOCH) // 300 for time in polyline.line_times]
        assert (vertex_indices[0], vertex_indices[-1] + 1, polyline.n_points) == (
            0,
            len(path),
            len(path),
        )
        assert list(zip(polyline.line_latitudes, polyline.line_longitudes)) == [
            path[n] for n in vertex_indices
        ]
        assert (
            all(
                is_within_tolerance(path, *arc)
                for arc in zip(vertex_indices, vertex_indices[1:])
            )
            and len(vertex_indices) == min_points[-1]
        )


def test_simplifying_long_zigzag_leg_avoids_quadratic_runtime(spark):
    positions = [
        {"latitude": abs(n % 8 - 4) / 2, "longitude": n % 360 - 180.0}
        for n in range(12_001)
    ]
    reports = [
        state("a", 300 * n, on_ground=False, **position)
        for n, position in enumerate(positions)
    ]
    start_time = monotonic()
    (polyline,) = tracks.simplify_paths(create_states_df(spark, reports)).collect()
    assert polyline.line_times == [START_EPOCH + 300 * n for n in range(0, 12_001, 4)]
    assert monotonic() - start_time < 120


def test_simplified_paths_fall_within_matching_flight_legs(spark, sample_dir):
    polylines = movement.flight_path_simplification(spark, sample_dir)
    legs = polylines.join(
        movement.flight_legs(spark, sample_dir), ["icao24", "leg_no"], "left"
    )
    within_leg_expr = (
        "forall(line_times, t -> timestamp_seconds(t) BETWEEN start_time AND end_time)"
    )
    assert_rows_equal(
        legs.selectExpr(f"{within_leg_expr} AND n_points <= n_snapshots").distinct(),
        [(True,)],
    )


def test_resampling_interpolates_across_antimeridian_but_not_long_gaps(spark):
    def make_report(seconds: int, longitude: float, altitude: float | None) -> dict:
        position = {"latitude": 0.0, "longitude": longitude, "baro_altitude": altitude}
        return state(time_position=START_EPOCH + seconds, **position)

    reports = [
        make_report(30, 179.9, 0.0),
        make_report(180, -179.85, 500.0),
        make_report(HOUR, -179.0, None),
    ]
    assert_rows_equal(
        tracks.resample_tracks(create_states_df(spark, reports)).drop(
            "icao24", "latitude"
        ),
        [
            (at(60), 179.95, 100.0, 150),
            (at(120), -179.95, 300.0, 150),
            (at(180), -179.85, 500.0, 0),
            (at(HOUR), -179.0, None, 0),
        ],
    )
