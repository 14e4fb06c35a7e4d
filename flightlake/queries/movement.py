"""Queries for flight, location and route analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from flightlake.analytics import encounters, flights, places, tracks
from flightlake.queries import inputs


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight legs of each aircraft."""
    return flights.flight_legs(inputs.read_states(spark, data_dir))


def aircraft_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distance covered and implausible position jumps per aircraft and day."""
    return flights.daily_distance(inputs.read_states(spark, data_dir))


def track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each aircraft's position and altitude to one-minute boundaries."""
    return tracks.resample_tracks(inputs.read_states(spark, data_dir))


def flight_path_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each flight path to a minimal polyline within a 5 km tolerance."""
    return tracks.simplify_paths(inputs.read_states(spark, data_dir))


def takeoffs_and_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect takeoffs and landings from ``on_ground`` transitions."""
    return flights.takeoffs_and_landings(inputs.read_states(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft in close proximity within a snapshot."""
    return encounters.close_encounters(inputs.read_states(spark, data_dir))


def position_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic density on a one-degree grid."""
    return places.density_grid(inputs.read_states(spark, data_dir))


def position_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 positions from each ten-degree grid cell."""
    row_id = struct("_metadata.file_name", "_metadata.row_index")
    return places.map_sample(inputs.read_states(spark, data_dir), row_id)


def ground_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify airfields by clustering on-ground aircraft positions."""
    return places.ground_sites(inputs.read_states(spark, data_dir))


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin and destination."""
    return places.route_flows(inputs.read_states(spark, data_dir))


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by their centrality in the route network."""
    return places.hub_rank(inputs.read_states(spark, data_dir))
