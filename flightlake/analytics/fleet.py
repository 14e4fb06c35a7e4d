"""Fleet composition and utilisation reports.

Reports that need only totals pre-aggregate states to one row per aircraft before joining the
registry. This keeps the join one-to-one, regardless of how many states an address has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    try_divide,
    unix_date,
    when,
    year,
)

from flightlake.analytics.measures import (
    hour_number,
    filter_joinable_states,
    n_aircraft,
    n_rows,
    sum_counts,
)
from flightlake.functions.text import nullify_tokens
from flightlake.functions.times import DAY, period_number
from flightlake.operators.coercion import (
    coerce_boolean,
    coerce_numeric,
    coerce_timestamps,
)
from flightlake.operators.distribution import exact_quantiles
from flightlake.operators.joins import lookup
from flightlake.operators.ranking import mode_from_counts
from flightlake.plans.layers import dedupe_registry
from flightlake.schemas import ADDRESS
from flightlake.sources.storage import materialize

DAYS_PER_YEAR = 365.25


def aircraft_sightings(states: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return a per-address Gold rollup with registry fields and a state count (``sightings``)."""
    return (
        states.groupBy(nullify_tokens(ADDRESS).alias(ADDRESS))
        .agg(count("*").alias("sightings"))
        .join(aircraft, ADDRESS, "left")
    )


def parse_equipment(registry: DataFrame) -> DataFrame:
    """Parse Bronze registry fields that Silver omits. Unparseable values become null.

    ``engine_count`` is set only when ``engines`` is a plain number rather than a description.
    """
    flags = ("modes", "adsb", "acars")
    return (
        dedupe_registry(registry)
        .select(ADDRESS, *flags, col("engines").alias("engine_count"), "reg_until")
        .transform(coerce_boolean, flags)
        .transform(coerce_numeric, ["engine_count"])
        .transform(coerce_timestamps, ["reg_until"], to="date")
    )


def model_profile(states: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Compute airborne counts and median speed and altitude per manufacturer and model."""
    keys = ["manufacturername", "model"]
    airborne = filter_joinable_states(states).filter(~col("on_ground"))
    models = materialize(aircraft.select(ADDRESS, *keys).dropna())
    enriched = lookup(
        airborne.select(ADDRESS, "velocity", "baro_altitude"), models, ADDRESS, "inner"
    )
    measures = ["velocity", "baro_altitude"]
    medians = (
        enriched.unpivot(keys, measures, "measure", "value")
        .transform(exact_quantiles, "value", [0.5], by=[*keys, "measure"])
        .groupBy(*keys)
        .agg(
            *[_quantile_of(measure).alias(f"median_{measure}") for measure in measures]
        )
    )
    manufacturer_window = Window.partitionBy("manufacturername")
    return (
        enriched.groupBy(*keys)
        .agg(n_rows(), n_aircraft())
        .withColumn(
            "maker_share", col("n_rows") / F.sum("n_rows").over(manufacturer_window)
        )
        .join(medians, keys, "left")
    )


def age_profile(states: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Count registered and observed aircraft per build decade, with mean age at observation."""
    activity = (
        filter_joinable_states(states)
        .groupBy(ADDRESS)
        .agg(n_rows(), F.sum(period_number("snapshot_time", DAY)).alias("day_sum"))
    )
    total_age_days = col("day_sum") - col("n_rows") * unix_date("built")
    return (
        aircraft.join(activity, ADDRESS, "left")
        .groupBy((floor(year("built") / 10) * 10).cast("int").alias("built_decade"))
        .agg(
            count("*").alias("n_registered"),
            count("n_rows").alias("n_seen"),
            *sum_counts("n_rows"),
            try_divide(F.sum(total_age_days), F.sum("n_rows") * DAYS_PER_YEAR).alias(
                "mean_age_years"
            ),
        )
    )


def owner_activity(states: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Report registered and observed aircraft, airborne hours and most common model per owner."""
    activity = (
        filter_joinable_states(states)
        .groupBy(ADDRESS, hour_number())
        .agg(bool_or(~col("on_ground")).alias("flew"))
        .groupBy(ADDRESS)
        .agg(count_if("flew").alias("airborne_hours"))
    )
    return (
        aircraft.filter(col("owner").isNotNull())
        .join(activity, ADDRESS, "left")
        .groupBy("owner", "model")
        .agg(
            count("*").alias("n_registered"),
            count("airborne_hours").alias("n_seen"),
            *sum_counts("airborne_hours"),
        )
        .groupBy("owner")
        .agg(
            *sum_counts("n_registered", "n_seen", "airborne_hours"),
            mode_from_counts("model", "n_registered").alias("top_model"),
        )
    )


def _quantile_of(measure: str) -> Column:
    return F.max(when(col("measure") == measure, col("quantile")))
