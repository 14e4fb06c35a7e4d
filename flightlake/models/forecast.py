"""Forecast one day of hourly aircraft counts for each country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
)

from flightlake.analytics.measures import hour_number, n_aircraft
from flightlake.functions.times import hour_label
from flightlake.sources.storage import materialize

# Exponential decay factor: the weight of each day relative to the following day.
DAILY_DECAY = 0.8
# Hourly aircraft count at which country and global seasonality are weighted equally.
SHRINKAGE_PRIOR_AIRCRAFT = 50
# Variance inflation of daily totals relative to independent counts. Hourly counts are correlated
# because aircraft stay active or inactive for many hours at a time.
OVERDISPERSION = 12
# A significant change on the last day is assumed to persist and grow by the same amount again.
TREND_HORIZON = 2


def forecast_last_day(states: DataFrame) -> DataFrame:
    """Return actual and predicted aircraft counts per country for all 24 hours of the latest day.

    The forecast uses only earlier days. Low-traffic countries have noisy counts, so each country's
    hourly mean is shrunk towards its share of global traffic for that hour, then scaled by the
    global trend to the extent that it exceeds noise. Hours with no states at all are treated as
    outages rather than zero traffic and are excluded from the fit.
    """
    counts = materialize(
        states.groupBy("origin_country", hour_number()).agg(n_aircraft())
    )
    (last_hour,) = counts.agg(F.max("hour")).first()
    start_hour = (last_hour or 0) // 24 * 24
    age = floor((start_hour - 1 - col("hour")) / 24)
    history = counts.filter(col("hour") < start_hour).withColumns(
        {"hour_of_day": pmod("hour", 24), "age": age, "weight": F.pow(DAILY_DECAY, age)}
    )

    weighted = col("n_aircraft") * col("weight")
    country_profiles = (
        history.filter(col("origin_country").isNotNull())
        .groupBy("origin_country")
        .agg(
            array(
                *[
                    F.sum(when(col("hour_of_day") == hour, weighted))
                    for hour in range(24)
                ]
            ).alias("sums")
        )
        .select("origin_country", posexplode("sums").alias("hour_of_day", "own_sum"))
        .join(broadcast(_global_seasonality(history)), "hour_of_day", "left")
        .withColumn("own", try_divide(coalesce("own_sum", lit(0.0)), "weight"))
        .withColumn("level", avg("own").over(Window.partitionBy("origin_country")))
    )

    country_weight = col("level") / (col("level") + SHRINKAGE_PRIOR_AIRCRAFT)
    baseline = country_weight * col("own") + (1 - country_weight) * col("level") * col(
        "shape"
    )
    return (
        country_profiles.withColumn(
            "hour", col("hour_of_day").cast("long") + start_hour
        )
        .join(counts, ["origin_country", "hour"], "left")
        .select(
            "origin_country",
            hour_label("hour").alias("snapshot_hour"),
            coalesce("n_aircraft", lit(0)).alias("actual_aircraft"),
            coalesce(baseline * col("trend"), "level", lit(0.0)).alias(
                "predicted_aircraft"
            ),
        )
    )


def _global_seasonality(history: DataFrame) -> DataFrame:
    """Return ``weight``, ``shape`` and ``trend`` for each hour of the day (at most 24 rows).

    ``shape`` is the hour's seasonal index, normalized to a mean of 1.
    """
    day_window = Window.partitionBy()
    expected = F.sum(when(isnotnull("latest"), col("usual"))).over(day_window)
    change = try_divide(F.sum("latest").over(day_window), expected) - 1
    signal = F.pow(change, 2)
    confidence = signal / (signal + try_divide(lit(OVERDISPERSION), expected))
    return (
        history.groupBy("hour_of_day", "age", "weight")
        .agg(F.sum("n_aircraft").alias("total"))
        .groupBy("hour_of_day")
        .agg(
            F.sum("weight").alias("weight"),
            expr("try_divide(sum(total * weight), sum(weight)) AS usual"),
            expr("max(if(age = 0, total, NULL)) AS latest"),
        )
        .select(
            "hour_of_day",
            "weight",
            try_divide("usual", avg("usual").over(day_window)).alias("shape"),
            greatest(
                1 + TREND_HORIZON * coalesce(confidence * change, lit(0.0)), lit(0.0)
            ).alias("trend"),
        )
    )
