"""Summary metrics, rankings and chart data over the full state history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from flightlake.analytics.measures import (
    merged_mean,
    partial_mean,
    status_counts,
    sum_counts,
)
from flightlake.functions.geo import has_position
from flightlake.functions.numbers import finite_or_null, is_finite, percentage
from flightlake.operators.distribution import (
    approximate_quantiles,
    exact_quantiles,
    histogram,
)
from flightlake.operators.ranking import mode_from_counts, top_values

# Report placeholder for the top country when no state has a country.
NOT_AVAILABLE = "No disponible"
QUARTILES = (0.25, 0.5, 0.75)
CHART_BINS = 40


def flight_status_split(states: DataFrame) -> DataFrame:
    """Return one row of airborne, grounded and unknown counts, with percentages of all states."""
    return states.agg(*status_counts()).withColumns(
        {
            "status_unknown": expr("n_rows - airborne - grounded"),
            "airborne_pct": percentage("airborne", "n_rows"),
            "grounded_pct": percentage("grounded", "n_rows"),
        }
    )


def traffic_figures(states: DataFrame) -> DataFrame:
    """Compute one row of counts, unrounded means and the top country in a single pass."""
    by_country = states.groupBy("origin_country").agg(
        *status_counts(),
        (count("*") - count_if(has_position())).alias("without_position"),
        *partial_mean("velocity"),
        *partial_mean("baro_altitude"),
    )
    top_country = mode_from_counts("origin_country", "n_rows")
    return by_country.agg(
        *sum_counts("n_rows", "airborne", "grounded", "without_position"),
        merged_mean("velocity"),
        merged_mean("baro_altitude"),
        coalesce(top_country, lit(NOT_AVAILABLE)).alias("top_country"),
    )


def traffic_summary(states: DataFrame) -> DataFrame:
    """Return a summary of counts, mean speed and altitude to two decimals, and the top country."""
    means = {name: F.round(name, 2) for name in ("mean_velocity", "mean_baro_altitude")}
    return traffic_figures(states).drop("without_position").withColumns(means)


def velocity_stats(states: DataFrame) -> DataFrame:
    """Return one row with mean, min and max speed in m/s, plus the missing count and rate."""
    return states.agg(*_mean_min_max("velocity"), *_missing_stats("velocity")).toDF(
        "mean_velocity", "min_velocity", "max_velocity", "n_missing", "missing_share"
    )


def altitude_stats(states: DataFrame) -> DataFrame:
    """Return one row with mean, min and max of both altitudes, plus barometric missing stats."""
    aggregates = [
        *_mean_min_max("baro_altitude"),
        *_mean_min_max("geo_altitude"),
        *_missing_stats("baro_altitude"),
    ]
    stat_names = [
        f"{kind}_{stat}" for kind in ("baro", "geo") for stat in ("mean", "min", "max")
    ]
    return states.agg(*aggregates).toDF(
        *stat_names, "baro_missing", "baro_missing_share"
    )


def velocity_quantiles(
    states: DataFrame, probabilities: Sequence[float] = QUARTILES
) -> DataFrame:
    """Return one row with ``n_values`` and exact speed quantiles in columns such as ``p25``."""
    quantile_cols = [
        F.max(when(col("probability") == probability, col("quantile"))).alias(
            f"p{100 * probability:g}".replace(".", "_")
        )
        for probability in probabilities
    ]
    n_values = coalesce(F.max("n_values"), lit(0)).alias("n_values")
    return exact_quantiles(states, "velocity", probabilities).agg(
        n_values, *quantile_cols
    )


def velocity_quantiles_approx(
    states: DataFrame,
    probabilities: Sequence[float] = QUARTILES,
    rank_error: float = 0.01,
) -> DataFrame:
    """Return an observed speed for each probability, within ``rank_error`` of the exact rank."""
    return approximate_quantiles(states, "velocity", probabilities, rank_error)


def top_countries(
    states: DataFrame, k: int = 10, *, include_null: bool = False
) -> DataFrame:
    """Return the top ``k`` origin countries by state count."""
    return top_values(states, "origin_country", k, include_null=include_null)


def top_models(gold: DataFrame, k: int = 10, weight: str | None = None) -> DataFrame:
    """Return the top ``k`` models by state count. ``weight`` names a column of states per row."""
    return top_values(gold, "model", k, weight=weight)


def velocity_histogram(states: DataFrame, bins: int = CHART_BINS) -> DataFrame:
    """Compute the speed histogram, excluding stationary aircraft."""
    return histogram(states.filter(col("velocity") > 0), "velocity", bins)


def altitude_histogram(states: DataFrame, bins: int = CHART_BINS) -> DataFrame:
    """Compute the histogram of barometric altitudes at or above sea level."""
    return histogram(states.filter(col("baro_altitude") >= 0), "baro_altitude", bins)


def valid_positions(states: DataFrame) -> DataFrame:
    """Return states with finite coordinates for the traffic map. Ranges are not checked."""
    return states.filter(has_position())


def speed_altitude_points(states: DataFrame) -> DataFrame:
    """Return states that are moving and at or above sea level, for the speed-altitude chart."""
    has_finite_values = is_finite("velocity") & is_finite("baro_altitude")
    return states.filter(has_finite_values).filter(
        "velocity > 0 AND baro_altitude >= 0"
    )


def _mean_min_max(measure: str) -> list[Column]:
    value = finite_or_null(measure)
    return [avg(value), F.min(value), F.max(value)]


def _missing_stats(measure: str) -> list[Column]:
    n_missing = count("*") - count(finite_or_null(measure))
    return [n_missing, try_divide(n_missing, count("*"))]
