"""Score flights for anomalies within their aircraft type to detect faulty or spoofed reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from flightlake.analytics.flights import MAX_GAP_SECONDS
from flightlake.analytics.measures import filter_joinable_states, max_of
from flightlake.functions.geo import great_circle_km, has_valid_coordinates
from flightlake.functions.numbers import finite_or_null
from flightlake.operators import sequences
from flightlake.operators.joins import lookup
from flightlake.schemas import ADDRESS
from flightlake.sources.storage import materialize

# Per-flight measures and the minimum spread of each. Without this floor, small deviations would get
# very high scores in types with near-zero variance.
#   max_velocity       maximum speed, m/s
#   max_baro_altitude  maximum barometric altitude, m
#   max_altitude_gap   maximum absolute difference between geometric and barometric altitude, m
#   max_slowness       maximum altitude-to-speed ratio, m per m/s (high flight requires high speed)
#   max_jump_km        maximum step distance in excess of what the reported speed allows
#   lag_km             total shortfall in distance travelled relative to the reported speed
MIN_SPREADS = {
    "max_velocity": 5.0,
    "max_baro_altitude": 300.0,
    "max_altitude_gap": 100.0,
    "max_slowness": 20.0,
    "max_jump_km": 50.0,
    "lag_km": 50.0,
}
# Prior weight of the pooled within-type spread, as an equivalent number of flights.
POOLED_SPREAD_FLIGHTS = 5
ANOMALY_THRESHOLD = 6.0

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_SCALE_FACTOR = 0.6745


def score_flights(states: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return one row per flight with measures, ``anomaly_score``, ``reason`` and ``is_anomalous``.

    The score is the highest robust z-score among the flight's measures, and ``reason`` names that
    measure. The baseline is the median of the ``n_peers`` flights of the same type, including this
    one. Flights of unknown type form one peer group. The smaller the group, the more its spread is
    shrunk towards the pooled within-type spread. Medians keep the anomalies from skewing the
    baseline. Scores are one-sided, as partially observed flights can have a low speed or altitude.
    """
    enriched = _compute_flight_measures(states).join(
        aircraft.select(ADDRESS, "typecode"), ADDRESS, "left"
    )
    flights = materialize(enriched.withColumn("type", struct("typecode")))
    medians = flights.groupBy("type").agg(
        _median_struct("{}").alias("centre"), count("*").alias("n")
    )
    with_medians = lookup(flights, materialize(medians), "type")
    mads = _median_struct("abs({0} - centre.{0})")
    type_mads = materialize(with_medians.groupBy("type").agg(mads.alias("own")))
    scores = [
        struct(_excess_score(name).alias("score"), lit(name).alias("reason"))
        for name in MIN_SPREADS
    ]
    return (
        lookup(with_medians, type_mads, "type")
        .withColumn("pooled", with_medians.filter("n > 1").agg(mads).scalar())
        .withColumn("worst", greatest(*scores))
        .select(
            ADDRESS,
            col("session_no").alias("leg_no"),
            "typecode",
            col("n").alias("n_peers"),
            "start_time",
            "end_time",
            "n_snapshots",
            *MIN_SPREADS,
            col("worst.score").alias("anomaly_score"),
            when(col("worst.score") > 0, col("worst.reason")).alias("reason"),
            (col("worst.score") >= ANOMALY_THRESHOLD).alias("is_anomalous"),
        )
    )


def _compute_flight_measures(states: DataFrame) -> DataFrame:
    """Compute the measures in ``MIN_SPREADS`` for the same legs as ``flights.flight_legs``."""
    lat, lon = (
        when(has_valid_coordinates(), col(axis)) for axis in ("latitude", "longitude")
    )
    snapshots = (
        filter_joinable_states(states)
        .filter(~col("on_ground"))
        .groupBy(ADDRESS, "snapshot_time")
        .agg(
            max_of("velocity"),
            max_of("baro_altitude"),
            F.max(finite_or_null(expr("abs(geo_altitude - baro_altitude)"))).alias(
                "max_altitude_gap"
            ),
            F.max(finite_or_null(expr("baro_altitude / (abs(velocity) + 1)"))).alias(
                "max_slowness"
            ),
            F.min(lat).alias("lat"),
            F.min(lon).alias("lon"),
            # Multiple positions for one address in a snapshot count as an instantaneous jump.
            great_circle_km(F.min(lat), F.min(lon), F.max(lat), F.max(lon)).alias(
                "scatter_km"
            ),
        )
    )
    distance_km = great_circle_km("previous.lat", "previous.lon", "lat", "lon")
    min_km, max_km = (
        bound_fn("max_velocity", "previous.max_velocity") * col("gap_seconds") / 1_000
        for bound_fn in (least, greatest)
    )
    steps = sequences.with_previous_within_gap(
        snapshots,
        [ADDRESS],
        "snapshot_time",
        ["lat", "lon", "max_velocity"],
        MAX_GAP_SECONDS,
    ).withColumns(
        {
            "max_jump_km": greatest(distance_km - max_km, "scatter_km"),
            # Lag from a stale position cancels out on the next step; a frozen track accumulates it.
            "lag_km": min_km
            - when(distance_km > 2 * min_km, 2 * min_km).otherwise(distance_km),
        }
    )

    aggs = [
        (F.sum if name == "lag_km" else F.max)(name).alias(name) for name in MIN_SPREADS
    ]
    slots = sequences.sessionize_slots(
        steps, [ADDRESS], "snapshot_time", MAX_GAP_SECONDS, *aggs
    )
    return sequences.sessions(slots, [ADDRESS], *aggs)


def _median_struct(expr_template: str) -> Column:
    values = {
        name: finite_or_null(expr(expr_template.format(name))) for name in MIN_SPREADS
    }
    return struct(
        *[percentile_approx(values[name], 0.5).alias(name) for name in values]
    )


def _excess_score(measure: str) -> Column:
    """Return the measure's robust z-score within its peer group, or zero if negative or missing."""
    type_mad, pooled_mad = (
        zeroifnull(f"{struct_col}.{measure}") for struct_col in ("own", "pooled")
    )
    type_weight = (col("n") - 1) / (col("n") - 1 + POOLED_SPREAD_FLIGHTS)
    mad = type_weight * type_mad + (1 - type_weight) * pooled_mad
    spread = greatest(mad / _MAD_SCALE_FACTOR, lit(MIN_SPREADS[measure]))
    return greatest(
        finite_or_null((col(measure) - col(f"centre.{measure}")) / spread), lit(0.0)
    )
