"""Track resampling and polyline simplification for visualization."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_size,
    asin,
    atan2,
    coalesce,
    col,
    collect_list,
    cos,
    element_at,
    explode,
    expr,
    floor,
    forall,
    get,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    zip_with,
)

from flightlake.analytics.flights import MAX_GAP_SECONDS, MAX_KM_PER_SECOND
from flightlake.analytics.measures import filter_with_address
from flightlake.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    great_circle_km,
    has_valid_coordinates,
)
from flightlake.functions.numbers import finite_or_null
from flightlake.functions.times import MAX_EPOCH_SECONDS
from flightlake.operators import sequences
from flightlake.schemas import ADDRESS

_AXES = ("latitude", "longitude")
# Arcs shorter than this, in radians, have no reliable direction in double precision.
_SHORTEST_ARC = 1e-7
_VECTOR = "struct<x: double, y: double, z: double>"
_PATH_CANDIDATES_TYPE = f"""array<struct<
    line: array<int>,
    compass: struct<east: {_VECTOR}, north: {_VECTOR}>,
    wedge: struct<low: double, high: double, holds_point: boolean>>>"""


def resample_tracks(states: DataFrame, step_seconds: int = 60) -> DataFrame:
    """Resample each aircraft's position and altitude onto a regular time grid.

    Values are linearly interpolated between consecutive positions within the gap and speed limits,
    and ``gap_seconds`` is the time between them. Longitude takes the shorter way around the globe.
    """
    timestamped_states = filter_with_address(states).filter(
        col("time_position").between(1, MAX_EPOCH_SECONDS)
    )
    points = _unambiguous_points(
        timestamped_states.withColumn("time", timestamp_seconds("time_position")),
        "time",
        F.max(finite_or_null("baro_altitude")).alias("baro_altitude"),
    )
    segments = sequences.with_previous_within_gap(
        points, [ADDRESS], "time", [*_AXES, "baro_altitude"], MAX_GAP_SECONDS
    )

    end_time = unix_seconds("time")
    gap = col("gap_seconds")
    tick = col("tick")
    distance_km = great_circle_km("previous.latitude", "previous.longitude", *_AXES)
    start_time = end_time - when(distance_km <= gap * MAX_KM_PER_SECOND, gap).otherwise(
        1
    )
    first_tick = start_time - start_time % step_seconds + step_seconds
    ticks = when(
        first_tick <= end_time, sequence(first_tick, end_time, lit(step_seconds))
    )

    def diff(name: str) -> Column:
        return col(name) - col(f"previous.{name}")

    def interpolate(name: str, delta: Column) -> Column:
        return col(f"previous.{name}") + delta * ((tick - start_time) / gap)

    dlon = diff("longitude")
    wrapped_dlon = (
        when(dlon > 180, dlon - 360).when(dlon <= -180, dlon + 360).otherwise(dlon)
    )
    longitude = interpolate("longitude", wrapped_dlon)
    interpolated = {
        "latitude": interpolate("latitude", diff("latitude")),
        "longitude": longitude - 360 * floor((longitude + 180) / 360),
        "baro_altitude": interpolate("baro_altitude", diff("baro_altitude")),
    }
    return segments.withColumn("tick", explode(ticks)).select(
        ADDRESS,
        timestamp_seconds(tick).alias("grid_time"),
        *[
            when(tick < end_time, value).otherwise(col(c)).alias(c)
            for c, value in interpolated.items()
        ],
        when(tick == end_time, 0).otherwise(gap).alias("gap_seconds"),
    )


def simplify_paths(states: DataFrame, tolerance_km: float = 5.0) -> DataFrame:
    """Simplify each leg in ``flights.flight_legs`` to the fewest points within the tolerance.

    Every dropped point is within ``tolerance_km`` of the arc between its retained neighbors. A leg
    has at most one point per snapshot, even if several aircraft share its address.
    """
    airborne = filter_with_address(states).filter(~col("on_ground"))
    slots = sequences.sessionize_slots(
        airborne, [ADDRESS], "snapshot_time", MAX_GAP_SECONDS
    )
    unit_vector = [
        (km / EARTH_RADIUS_KM).alias(c) for c, km in zip("xyz", cartesian_km(*_AXES))
    ]
    point = struct(unix_seconds("snapshot_time").alias("time"), *_AXES, *unit_vector)
    return (
        _unambiguous_points(airborne, "snapshot_time")
        .select("*", sequences.time_slot("snapshot_time", MAX_GAP_SECONDS))
        .join(slots.select(ADDRESS, "slot", "session_no"), [ADDRESS, "slot"])
        .groupBy(ADDRESS, col("session_no").alias("leg_no"))
        .agg(sort_array(collect_list(point)).alias("points"))
        .withColumn(
            "line", _simplify_points(col("points"), tolerance_km / EARTH_RADIUS_KM)
        )
        .select(
            ADDRESS,
            "leg_no",
            array_size("points").cast("long").alias("n_points"),
            *[col(f"line.{name}").alias(f"line_{name}s") for name in ("time", *_AXES)],
        )
    )


def _unambiguous_points(
    states: DataFrame, time_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per address and timestamp that has exactly one distinct valid position."""
    is_unique = expr(
        "min(latitude) = max(latitude) AND min(longitude) = max(longitude)"
    )
    position = when(is_unique, struct(*[F.min(axis).alias(axis) for axis in _AXES]))
    points = (
        states.filter(has_valid_coordinates())
        .groupBy(ADDRESS, time_col)
        .agg(position.alias("at"), *aggregates)
    )
    return points.filter("at IS NOT NULL").select("*", "at.*").drop("at")


def _simplify_points(points: Column, tolerance: float) -> Column:
    """Return a path with the fewest arcs that keeps every skipped point within the tolerance.

    An arc with a feasible bearing is invalid only where the track doubles back, so the first search
    accepts all such arcs. If its result fails validation, a second search checks each arc it tries.
    """

    def is_valid_arc(start: Column, end: Column) -> Column:
        skipped_points = F.slice(points, start + 2, end - start - 1)
        return _all_near_arc(
            skipped_points, get(points, start), get(points, end), tolerance
        )

    def recompute_if_invalid(path: Column) -> Column:
        starts, ends = (F.slice(path, first, size(path) - 1) for first in (1, 2))
        has_invalid_arc = array_contains(zip_with(starts, ends, is_valid_arc), False)
        return when(
            has_invalid_arc, _shortest_path_indices(points, tolerance, is_valid_arc)
        ).otherwise(path)

    path = _bind_once(
        _shortest_path_indices(points, tolerance, lambda start, end: lit(True)),
        recompute_if_invalid,
    )
    return transform(path, lambda index: get(points, index))


def _shortest_path_indices(
    points: Column, tolerance: float, is_valid_arc: Callable[[Column, Column], Column]
) -> Column:
    """Return the point indices of a shortest path over feasible arcs that pass ``is_valid_arc``.

    The best path to a point extends the shortest candidate path that can reach it in one arc.
    Following Chan and Chin (1996), each candidate tracks a wedge: the range of bearings from its
    endpoint that pass within the tolerance of all later points. Only arcs inside the wedge are
    feasible, and a candidate is pruned once its wedge is empty.
    """

    def make_candidate(path: Column, point: Column) -> Column:
        unbounded = lit(None).cast("double")
        wedge = _wedge(unbounded, unbounded, lit(None).cast("boolean"))
        return struct(path.alias("line"), _tangent_basis(point).alias("compass"), wedge)

    def update_candidates(candidates: Column, point: Column) -> Column:
        def update_wedge(candidate: Column) -> Column:
            wedge = _narrow_wedge(
                candidate.wedge, candidate.compass, point, tolerance
            ).alias("wedge")
            return struct(
                candidate.line.alias("line"), candidate.compass.alias("compass"), wedge
            )

        def select_shorter_path(best_path: Column, candidate: Column) -> Column:
            is_eligible = (
                size(candidate.line) < size(best_path)
            ) & candidate.wedge.holds_point
            is_better = is_eligible & is_valid_arc(
                element_at(candidate.line, -1), point.place
            )
            return when(is_better, candidate.line).otherwise(best_path)

        def append_best_candidate(active: Column) -> Column:
            best_path = aggregate(
                active, element_at(active, -1).line, select_shorter_path
            )
            return array_append(
                active, make_candidate(array_append(best_path, point.place), point)
            )

        def has_nonempty_wedge(candidate: Column) -> Column:
            return coalesce(candidate.wedge.low <= candidate.wedge.high, lit(True))

        return _bind_once(
            F.filter(transform(candidates, update_wedge), has_nonempty_wedge),
            append_best_candidate,
        )

    indexed_points = transform(
        points, lambda point, index: point.withField("place", index)
    )
    initial = array(make_candidate(array(lit(0)), get(points, 0))).cast(
        _PATH_CANDIDATES_TYPE
    )
    return element_at(
        aggregate(F.slice(indexed_points, 2, size(points)), initial, update_candidates),
        -1,
    ).line


def _tangent_basis(point: Column) -> Column:
    """Return the ``east`` and ``north`` unit vectors of the tangent plane at a point."""
    latitude, longitude = (radians(point[axis]) for axis in _AXES)
    east = _vector(-sin(longitude), cos(longitude), lit(0.0))
    north = _vector(-point.z * cos(longitude), -point.z * sin(longitude), cos(latitude))
    return struct(east.alias("east"), north.alias("north"))


def _narrow_wedge(
    wedge: Column, basis: Column, point: Column, tolerance: float
) -> Column:
    """Restrict a wedge to the bearings that pass within the tolerance of ``point``.

    A point near the wedge's apex adds no constraint. The tolerance is padded slightly so that
    rounding errors never reject a valid arc.
    """
    radius = math.sin(min(tolerance, math.pi / 2)) + _SHORTEST_ARC

    def to_bearing_range(offset: Column) -> Column:
        distance = sqrt(offset.east * offset.east + offset.north * offset.north)
        center = coalesce((wedge.low + wedge.high) / 2, lit(0.0))
        delta = (
            pmod(atan2(offset.east, offset.north) - center + math.pi, math.tau)
            - math.pi
        )
        bearing_range = struct(
            (center + delta).alias("bearing"), asin(radius / distance).alias("spread")
        )
        return when(distance > radius, bearing_range)

    def intersect(bearing_range: Column) -> Column:
        return _wedge(
            greatest(wedge.low, bearing_range.bearing - bearing_range.spread),
            least(wedge.high, bearing_range.bearing + bearing_range.spread),
            coalesce(bearing_range.bearing.between(wedge.low, wedge.high), lit(True)),
        )

    offset = struct(
        *[_dot(point, basis[axis]).alias(axis) for axis in ("east", "north")]
    )
    return _bind_once(_bind_once(offset, to_bearing_range), intersect)


def _wedge(low: Column, high: Column, contains_point: Column) -> Column:
    fields = low.alias("low"), high.alias("high"), contains_point.alias("holds_point")
    return struct(*fields).alias("wedge")


def _all_near_arc(
    points: Column, start: Column, end: Column, tolerance: float
) -> Column:
    """Check that all unit vectors are within ``tolerance`` radians of the minor arc start-end."""

    def build_arc(endpoints: Column) -> Column:
        u, v = endpoints.start, endpoints.end
        normal = [u[b] * v[c] - u[c] * v[b] for b, c in ("yz", "zx", "xy")]
        return struct(
            u.alias("start"),
            v.alias("end"),
            _vector(*normal).alias("normal"),
            _dot(u, v).alias("span"),
            hypot(hypot(*normal[:2]), normal[2]).alias("width"),
        )

    def is_near(point: Column, arc: Column) -> Column:
        cos_start = _dot(point, arc.start)
        cos_end = _dot(point, arc.end)
        projects_onto_arc = (cos_end >= arc.span * cos_start) & (
            cos_start >= arc.span * cos_end
        )
        is_near_plane = (
            F.abs(_dot(point, arc.normal)) <= math.sin(tolerance) * arc.width
        )
        is_near_endpoint = greatest(cos_start, cos_end) >= math.cos(tolerance)
        return (
            is_near_plane & projects_onto_arc & (arc.width > _SHORTEST_ARC)
        ) | is_near_endpoint

    arc = _bind_once(struct(start.alias("start"), end.alias("end")), build_arc)
    return _bind_once(
        arc, lambda arc: forall(points, lambda point: is_near(point, arc))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``. In a lambda, Spark would recompute it per use."""
    return get(transform(array(value), func), 0)


def _vector(*components: Column) -> Column:
    return struct(
        *[component.alias(axis) for axis, component in zip("xyz", components)]
    )


def _dot(u: Column, v: Column) -> Column:
    return u.x * v.x + u.y * v.y + u.z * v.z
