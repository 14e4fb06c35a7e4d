"""Queries that fit models and apply them to both training and holdout data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlake.functions.numbers import finite_or_null, is_finite
from flightlake.models import aircraft_type, altitude, anomalies, forecast, phases
from flightlake.models.ground_status import GroundStatusModel
from flightlake.models.holdout import hold_out_last_day
from flightlake.queries import inputs
from flightlake.schemas import ADDRESS


def speed_altitude_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of speed on altitude for each aircraft type."""
    states = inputs.read_states(spark, data_dir)
    aircraft = inputs.read_aircraft(spark, data_dir)
    return altitude.fit_speed_altitude(states, aircraft)


def geo_altitude_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict geometric altitude for states with a barometric one, holding out the last day."""
    states = hold_out_last_day(inputs.read_states(spark, data_dir)).filter(
        is_finite("baro_altitude")
    )
    model = altitude.GeoAltitudeModel.fit(states.filter("NOT held_out"))
    return states.select(
        ADDRESS,
        "snapshot_time",
        "baro_altitude",
        finite_or_null("geo_altitude").alias("geo_altitude"),
        "held_out",
        model.prediction().alias("predicted_geo_altitude"),
    )


def ground_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``on_ground`` for every state, holding out the last day."""
    states = hold_out_last_day(inputs.read_states(spark, data_dir))
    predictions = GroundStatusModel.fit(states.filter("NOT held_out")).transform(states)
    columns = [ADDRESS, "snapshot_time", "on_ground", "held_out", "predicted_on_ground"]
    return predictions.select(*columns)


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster states into five flight phases."""
    return phases.cluster_flight_phases(inputs.read_states(spark, data_dir))


def typecode_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each aircraft seen in flight, holding out addresses ending in 0-3."""
    states = inputs.read_states(spark, data_dir)
    aircraft = inputs.read_aircraft(spark, data_dir)
    return aircraft_type.infer_typecodes(
        states, aircraft, col(ADDRESS).rlike(r"[0-3]\z")
    )


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly aircraft counts per country from the preceding days."""
    return forecast.forecast_last_day(inputs.read_states(spark, data_dir))


def track_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight for path, speed and altitude anomalies relative to its aircraft type."""
    return anomalies.score_flights(
        inputs.read_states(spark, data_dir), inputs.read_aircraft(spark, data_dir)
    )
