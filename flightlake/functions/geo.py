"""Geospatial expressions on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
)

from flightlake.functions import ColumnOrName, as_column
from flightlake.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0


def has_position() -> Column:
    """Check that ``latitude`` and ``longitude`` are both finite, regardless of range."""
    return is_finite("latitude") & is_finite("longitude")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are both within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def grid_cell(degrees: int) -> list[Column]:
    """Return the south-west corner of a position's grid cell as ``cell_lat`` and ``cell_lon``.

    The north pole and the 180th meridian are clamped to the last cell.
    """
    return [
        least(_floor_to_multiple(name, degrees), lit(limit - degrees))
        .cast("int")
        .alias(alias)
        for name, limit, alias in (
            ("latitude", 90, "cell_lat"),
            ("longitude", 180, "cell_lon"),
        )
    ]


def _floor_to_multiple(name: str, step: int) -> Column:
    return floor(floor(name) / step) * step


def great_circle_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the haversine distance in km, which is numerically stable for nearby points."""
    sin_half_dlat = sin(radians(as_column(to_lat) - as_column(from_lat)) / 2)
    sin_half_dlon = sin(radians(as_column(to_lon) - as_column(from_lon)) / 2)
    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    half_angle = asin(
        sqrt(F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2))
    )
    # For antipodal points, rounding can push the sine just above 1, where asin returns NaN.
    return nanvl(half_angle, pi() / 2) * (2 * EARTH_RADIUS_KM)


def cartesian_km(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Return Earth-centered x, y and z, which are continuous at the poles and the antimeridian."""
    latitude = radians(latitude)
    longitude = radians(longitude)
    axis_distance = cos(latitude) * EARTH_RADIUS_KM
    return [
        axis_distance * cos(longitude),
        axis_distance * sin(longitude),
        sin(latitude) * EARTH_RADIUS_KM,
    ]
