"""Derive flight legs, take-offs, landings and distances from consecutive snapshots.

Many aircraft can share a placeholder address. To limit skew, states are first aggregated to one row
per address and timestamp, so no address has more rows than a continuously reporting aircraft.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_seconds,
    when,
)

from flightlake.analytics.measures import filter_with_address, max_of
from flightlake.functions.geo import great_circle_km, has_valid_coordinates
from flightlake.functions.times import MAX_EPOCH_SECONDS, utc_date
from flightlake.operators import sequences
from flightlake.operators.coercion import epoch_to_timestamp
from flightlake.operators.ranking import mode_from_counts
from flightlake.schemas import ADDRESS
from flightlake.sources.storage import materialize

# Aircraft activity is not inferred across longer reporting gaps.
MAX_GAP_SECONDS = 1_800
# Exceeds the ground speed of any airliner.
MAX_KM_PER_SECOND = 0.4
# The transponder codes for hijacking, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")


def flight_legs(states: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return one row per airborne session with max altitude, max speed and modal call sign."""
    airborne = filter_with_address(states).filter(~col("on_ground"))
    max_columns = ("max_baro_altitude", "max_velocity")
    slot_aggs = max_of("baro_altitude"), max_of("velocity")
    slots = materialize(
        sequences.sessionize_slots(
            airborne, [ADDRESS], "snapshot_time", max_gap_seconds, *slot_aggs
        )
    )
    callsign_counts = (
        airborne.filter(col("callsign") != "")
        .groupBy(
            ADDRESS, sequences.time_slot("snapshot_time", max_gap_seconds), "callsign"
        )
        .agg(sequences.distinct_times_in_slot("snapshot_time").alias("times"))
        .join(slots, [ADDRESS, "slot"])
        .groupBy(ADDRESS, "session_no", "callsign")
        .agg(F.sum("times").alias("times"))
    )
    return (
        slots.unionByName(callsign_counts, allowMissingColumns=True)
        .transform(
            sequences.sessions,
            [ADDRESS],
            mode_from_counts("callsign", "times").alias("callsign"),
            *[F.max(name).alias(name) for name in max_columns],
        )
        .withColumnRenamed("session_no", "leg_no")
    )


def takeoffs_and_landings(
    states: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Detect ``on_ground`` transitions per aircraft, skipping timestamps with conflicting flags."""
    statuses = (
        filter_with_address(states)
        .filter(col("on_ground").isNotNull())
        .groupBy(ADDRESS, "snapshot_time")
        .agg(
            F.min("on_ground").alias("grounded"),
            F.max("on_ground").alias("any_grounded"),
        )
        .filter("grounded = any_grounded")
    )
    return (
        sequences.with_previous_within_gap(
            statuses, [ADDRESS], "snapshot_time", ["grounded"], max_gap_seconds
        )
        .filter("grounded != previous.grounded")
        .select(
            ADDRESS,
            col("snapshot_time").alias("event_time"),
            when(col("grounded"), "landing").otherwise("takeoff").alias("event_kind"),
            "gap_seconds",
        )
    )


def daily_distance(
    states: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Compute position steps, implausible jumps and distance travelled per aircraft and day.

    Positions are ordered by ``time_position``, latitude and longitude. Any step between positions
    within the same second is a jump, so these are counted without sorting. Only the first and last
    position of each second are needed.
    """
    position = struct("latitude", "longitude")
    positions_by_second = (
        epoch_to_timestamp(
            filter_with_address(states).filter(has_valid_coordinates()),
            ["time_position"],
        )
        .filter(unix_seconds("time_position").between(1, MAX_EPOCH_SECONDS))
        .select(ADDRESS, "time_position", "latitude", "longitude")
        .distinct()
        .groupBy(ADDRESS, "time_position")
        .agg(
            (count("*") - 1).alias("instant_jumps"),
            F.min(position).alias("entry"),
            F.max(position).alias("exit"),
        )
    )
    is_jump = col("km") > col("gap_seconds") * MAX_KM_PER_SECOND
    return (
        sequences.with_previous_within_gap(
            positions_by_second, [ADDRESS], "time_position", ["exit"], max_gap_seconds
        )
        .withColumn("km", _distance_km("previous.exit", "entry"))
        .groupBy(ADDRESS, utc_date("time_position").alias("flight_date"))
        .agg(
            (F.sum("instant_jumps") + count("gap_seconds")).alias("n_steps"),
            (F.sum("instant_jumps") + count_if(is_jump)).alias("n_jumps"),
            coalesce(F.sum(when(~is_jump, col("km"))), lit(0.0)).alias("distance_km"),
        )
        .filter("n_steps > 0")
    )


def emergency_reports(states: DataFrame) -> DataFrame:
    """Return the address, squawk and time of every state with an emergency transponder code."""
    emergencies = filter_with_address(states).filter(
        col("squawk").isin(*EMERGENCY_SQUAWKS)
    )
    return emergencies.select(ADDRESS, "squawk", "snapshot_time")


def emergency_episodes(
    reports: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Sessionize emergency reports by aircraft and squawk, returning one row per session."""
    keys = [ADDRESS, "squawk"]
    slots = sequences.sessionize_slots(reports, keys, "snapshot_time", max_gap_seconds)
    return sequences.sessions(slots, keys).drop("session_no")


def _distance_km(origin: str, destination: str) -> Column:
    axes = ("latitude", "longitude")
    return great_circle_km(
        *[f"{point}.{axis}" for point in (origin, destination) for axis in axes]
    )
