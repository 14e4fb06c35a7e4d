"""Detect close encounters between aircraft using a spatial self-join within each snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from flightlake.analytics.measures import filter_with_address
from flightlake.functions.geo import (
    cartesian_km,
    great_circle_km,
    has_valid_coordinates,
)
from flightlake.functions.numbers import is_finite
from flightlake.operators.joins import lookup
from flightlake.schemas import ADDRESS
from flightlake.sources.storage import materialize

# Cell edge length as a multiple of the search distance. Smaller cells replicate more points;
# larger cells produce more candidate pairs.
_CELL_SIZE = 4
# To limit skew, larger cells are salted into tiles of about this many points, spread across tasks.
TILE_POINTS = 1_024


def close_encounters(
    states: DataFrame,
    max_km: float = 2.0,
    max_vertical_m: float = 150.0,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return each pair of nearby airborne addresses per snapshot, with their minimum distance.

    Points are compared only within a grid cell keyed by snapshot, altitude and Earth-centred
    coordinates. The cost therefore scales with the number of nearby pairs, even at the poles and
    across the antimeridian.
    """
    points = (
        filter_with_address(states)
        .filter(
            ~col("on_ground") & is_finite("baro_altitude") & has_valid_coordinates()
        )
        .select("snapshot_time", ADDRESS, "latitude", "longitude", "baro_altitude")
    )
    cell_points = _explode_to_cells(points, max_km, max_vertical_m)
    # Most points have no others in their cell. Prune those first, shuffling only cell IDs.
    multi_point_cells = materialize(
        cell_points.groupBy("cell").count().filter("count > 1").select("cell")
    )
    colocated_points = materialize(
        lookup(cell_points, multi_point_cells, "cell", "inner").distinct()
    )
    candidates = colocated_points.join(
        _shared_cells(colocated_points, tile_points), "cell"
    )

    # Exclude each cell's most frequent address from one side to avoid joining it to itself.
    address = col(ADDRESS)
    top_address = col("host")
    replicated = candidates.filter(address != top_address).withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    salted = candidates.withColumn("tile", pmod(xxhash64(*points.columns), "tiles"))
    a = col(f"a.{ADDRESS}")
    b = col(f"b.{ADDRESS}")
    distance = great_circle_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return (
        replicated.alias("a")
        .join(salted.alias("b"), ["snapshot_time", "cell", "tile"])
        .filter((a < b) | (b == col("b.host")))
        .filter(
            F.abs(col("a.baro_altitude") - col("b.baro_altitude")) <= max_vertical_m
        )
        .filter(distance <= max_km)
        .withColumns({"icao24_a": least(a, b), "icao24_b": greatest(a, b)})
        .groupBy("snapshot_time", "icao24_a", "icao24_b")
        .agg(F.min(distance).alias("distance_km"))
    )


def _explode_to_cells(
    points: DataFrame, max_km: float, max_vertical_m: float
) -> DataFrame:
    """Replicate each point to every ``cell`` within range in the positive direction of each axis.

    Two nearby points then share the cell with the greater of their indexes on every axis. A chord
    is never longer than its arc, so the surface distance is a safe bound in Cartesian space.
    """
    axes = [(axis, max_km) for axis in cartesian_km("latitude", "longitude")]
    axes.append((col("baro_altitude"), max_vertical_m))
    index_ranges = {f"index_{i}": _cell_range(*axis) for i, axis in enumerate(axes)}
    exploded = points.withColumns(index_ranges)
    for name in index_ranges:
        exploded = exploded.withColumn(name, explode(name))
    return exploded.select(
        *points.columns, xxhash64("snapshot_time", *index_ranges).alias("cell")
    )


def _cell_range(coordinate: Column, search_distance: float) -> Column:
    position = coordinate / (search_distance * _CELL_SIZE)
    # The margin covers floating-point error in the coordinate.
    return sequence(floor(position), floor(position + (1 + 1e-6) / _CELL_SIZE))


def _shared_cells(cell_points: DataFrame, tile_points: int) -> DataFrame:
    """Return multi-address cells with their most frequent address (``host``) and tile count."""
    return (
        cell_points.groupBy("cell", ADDRESS)
        .agg(count("*").alias("points"))
        .groupBy("cell")
        .agg(
            count("*").alias("addresses"),
            max_by(ADDRESS, struct("points", ADDRESS)).alias("host"),
            ceil(F.sum("points") / tile_points).alias("tiles"),
        )
        .filter("addresses > 1")
    )
