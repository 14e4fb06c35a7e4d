"""Queries for traffic metrics, rankings, chart data and time series."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.analytics import series, sketches, traffic
from flightlake.operators import ranking
from flightlake.plans.lake import Lake
from flightlake.plans.layers import prepare_for_gold
from flightlake.queries import inputs
from flightlake.schemas import ADDRESS


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten aircraft models by sighting count."""
    return traffic.top_models(
        inputs.read_sightings(spark, data_dir), weight="sightings"
    )


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent countries of origin."""
    return traffic.top_countries(inputs.read_states(spark, data_dir))


def most_frequent(
    spark: SparkSession, data_dir: str, column: str = "origin_country"
) -> DataFrame:
    """Return the most frequent value of a state column."""
    return ranking.most_frequent(
        inputs.read_states(spark, data_dir), column, traffic.NOT_AVAILABLE
    )


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the state history."""
    return traffic.traffic_summary(inputs.read_states(spark, data_dir))


def flight_status_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down states by flight status: airborne, on the ground or unknown."""
    return traffic.flight_status_split(inputs.read_states(spark, data_dir))


def velocity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and range of velocity."""
    return traffic.velocity_stats(inputs.read_states(spark, data_dir))


def velocity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact velocity quartiles."""
    return traffic.velocity_quantiles(inputs.read_states(spark, data_dir))


def velocity_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate velocity quartiles with at most 1% rank error."""
    return traffic.velocity_quantiles_approx(inputs.read_states(spark, data_dir))


def altitude_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and range of barometric and geometric altitude."""
    return traffic.altitude_stats(inputs.read_states(spark, data_dir))


def velocity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin velocity histogram."""
    return traffic.velocity_histogram(inputs.read_states(spark, data_dir))


def altitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin altitude histogram."""
    return traffic.altitude_histogram(inputs.read_states(spark, data_dir))


def valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid positions for the traffic map."""
    points_df = prepare_for_gold(
        traffic.valid_positions(inputs.read_states(spark, data_dir))
    )
    return points_df.select(ADDRESS, "snapshot_time", "latitude", "longitude")


def speed_altitude_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for the speed vs. altitude scatter plot."""
    points_df = prepare_for_gold(
        traffic.speed_altitude_points(inputs.read_states(spark, data_dir))
    )
    return points_df.select(ADDRESS, "snapshot_time", "baro_altitude", "velocity")


def hourly_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly traffic series from the first observed hour to the last."""
    return series.hourly_traffic(inputs.read_states(spark, data_dir))


def top_countries_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by aircraft count for each hour."""
    return series.top_countries_by_hour(inputs.read_states(spark, data_dir))


def country_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by day and country, with subtotals and a grand total."""
    return series.country_day_totals(inputs.read_states(spark, data_dir))


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aircraft that appear or disappear between consecutive snapshots."""
    return series.snapshot_turnover(inputs.read_states(spark, data_dir))


def distinct_aircraft_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per hour, per day and overall from stored hourly sketches."""
    sketch_table = Lake.temporary(spark).silver_table("aircraft_sketches")
    sketch_table.replace(
        sketches.hourly_aircraft_sketches(inputs.read_states(spark, data_dir))
    )
    return sketches.distinct_aircraft(sketch_table.read())


def frequent_callsigns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent call signs in the state history, with approximate counts."""
    return sketches.frequent_callsigns(inputs.read_states(spark, data_dir))
