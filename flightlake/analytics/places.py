"""Geospatial traffic reports: maps, airfields and routes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    row_number,
    xxhash64,
)

from flightlake.analytics.measures import (
    filter_with_address,
    mean_of,
    n_aircraft,
    n_rows,
)
from flightlake.functions.geo import grid_cell, has_valid_coordinates
from flightlake.functions.times import seconds_between
from flightlake.operators.distribution import exact_quantiles
from flightlake.operators.graph import connected_components, page_rank
from flightlake.operators.joins import lookup
from flightlake.operators.sequences import with_previous
from flightlake.schemas import ADDRESS
from flightlake.sources.storage import materialize

# Sites use a grid of 0.01-degree cells (about 1 km). Cell (y, x) has the ID y * _ROW_LENGTH + x,
# which sorts by y, then x. Grid rows are padded so that neighbour offsets never wrap around.
SITE_CELLS_PER_DEGREE = 100
_ROW_LENGTH = 100_000
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1)


def density_grid(states: DataFrame) -> DataFrame:
    """Aggregate traffic for each non-empty one-degree grid cell."""
    return (
        states.filter(has_valid_coordinates())
        .groupBy(*grid_cell(1))
        .agg(
            n_rows(),
            n_aircraft(),
            count_if("on_ground").alias("grounded"),
            mean_of("baro_altitude"),
        )
    )


def map_sample(
    states: DataFrame, row_id: Column, per_cell: int = 100, degrees: int = 10
) -> DataFrame:
    """Sample up to ``per_cell`` positions from each grid cell so that sparse regions stay visible.

    Rows are ranked by a hash of their position and ``row_id``, which must distinguish duplicate
    rows. The stratified sample is therefore deterministic, regardless of partitioning.
    """
    cell_keys = ["cell_lat", "cell_lon"]
    sample_key = xxhash64(row_id, "latitude", "longitude") / 2.0**64 + 0.5
    positions = states.filter(has_valid_coordinates()).select(
        *grid_cell(degrees), "latitude", "longitude", sample_key.alias("lot")
    )
    # Safe to broadcast: even a one-degree grid has only 180 x 360 cells.
    cell_counts = broadcast(
        positions.groupBy(*cell_keys).agg(count("*").alias("cell_rows"))
    )
    # Spark applies the limit per task before the shuffle, so dense cells are not shuffled in full.
    sample_window = Window.partitionBy(*cell_keys).orderBy(
        "lot", "latitude", "longitude"
    )
    return (
        positions.withColumn("draw_no", row_number().over(sample_window))
        .filter(col("draw_no") <= per_cell)
        .join(cell_counts, cell_keys)
        .select(*cell_keys, "draw_no", "cell_rows", "latitude", "longitude")
    )


def ground_sites(states: DataFrame, min_rows: int = 2) -> DataFrame:
    """Find airfields as connected components of cells with at least ``min_rows`` ground states."""
    y, x = (
        floor(col(axis) * SITE_CELLS_PER_DEGREE) for axis in ("latitude", "longitude")
    )
    grounded = states.filter(col("on_ground") & has_valid_coordinates()).select(
        (y * _ROW_LENGTH + x).alias("cell"), ADDRESS, "latitude", "longitude"
    )
    cells = materialize(
        grounded.groupBy("cell").count().filter(col("count") >= min_rows).select("cell")
    )
    neighbours = array(*[col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS])
    edges = cells.select(
        col("cell").alias("src"), explode(neighbours).alias("dst")
    ).join(cells.toDF("dst"), "dst")
    sites = materialize(
        cells.join(
            connected_components(edges).toDF("cell", "site"), "cell", "left"
        ).select("cell", coalesce("site", "cell").alias("site"))
    )
    site_y = floor(F.min("cell") / _ROW_LENGTH + 0.5)
    return (
        lookup(grounded, sites, "cell", "inner")
        .groupBy("site")
        .agg(
            site_y.cast("int").alias("site_y"),
            (F.min("cell") - site_y * _ROW_LENGTH).cast("int").alias("site_x"),
            count_distinct("cell").alias("n_cells"),
            n_rows(),
            n_aircraft(),
            avg("latitude").alias("mean_latitude"),
            avg("longitude").alias("mean_longitude"),
        )
        .drop("site")
    )


def trips(states: DataFrame) -> DataFrame:
    """Return each aircraft's trips between consecutive stops in different one-degree cells.

    Timestamps at which an address is on the ground in multiple cells are skipped as ambiguous.
    """
    lat = floor("latitude").cast("int")
    lon = floor("longitude").cast("int")
    stops = (
        filter_with_address(states)
        .filter(col("on_ground") & has_valid_coordinates())
        .groupBy(ADDRESS, "snapshot_time")
        .agg(
            F.min(lat).alias("lat"),
            F.min(lon).alias("lon"),
            ((F.min(lat) == F.max(lat)) & (F.min(lon) == F.max(lon))).alias(
                "in_one_cell"
            ),
        )
        .filter("in_one_cell")
    )
    return (
        with_previous(stops, [ADDRESS], "snapshot_time", ["lat", "lon"])
        .filter("lat != previous.lat OR lon != previous.lon")
        .withColumn(
            "seconds", seconds_between("previous.snapshot_time", "snapshot_time")
        )
        .selectExpr(
            ADDRESS,
            "previous.lat AS from_lat",
            "previous.lon AS from_lon",
            "lat AS to_lat",
            "lon AS to_lon",
            "seconds",
        )
    )


def route_flows(states: DataFrame) -> DataFrame:
    """Compute trip count, aircraft count and median duration per origin-destination cell pair."""
    route_keys = ["from_lat", "from_lon", "to_lat", "to_lon"]
    all_trips = materialize(trips(states))
    medians = exact_quantiles(all_trips, "seconds", [0.5], by=route_keys)
    return (
        all_trips.groupBy(*route_keys)
        .agg(count("*").alias("n_trips"), n_aircraft())
        .join(medians.selectExpr(*route_keys, "quantile AS median_seconds"), route_keys)
    )


def hub_rank(
    states: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each cell in the route graph, weighted by trip count."""
    routes = (
        trips(states)
        .groupBy(
            expr("struct(from_lat AS cell_lat, from_lon AS cell_lon) AS src"),
            expr("struct(to_lat AS cell_lat, to_lon AS cell_lon) AS dst"),
        )
        .agg(count("*").alias("weight"))
    )
    return page_rank(routes, iterations, damping).selectExpr(
        "node.*", "weight_in AS trips_in", "weight_out AS trips_out", "score"
    )
