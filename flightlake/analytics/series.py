"""Traffic time series for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from flightlake.analytics.measures import (
    filter_with_address,
    hour_number,
    mean_of,
    merged_mean,
    n_aircraft,
    partial_mean,
    status_counts,
    sum_counts,
)
from flightlake.functions.numbers import percentage
from flightlake.functions.times import hour_label, seconds_between, utc_date
from flightlake.operators.sequences import with_previous
from flightlake.schemas import ADDRESS


def hourly_traffic(states: DataFrame) -> DataFrame:
    """Compute hourly counts and means, filling gaps between the first and last observed hour."""
    observed = states.groupBy(hour_number()).agg(
        *status_counts(),
        count_distinct("snapshot_time").alias("n_snapshots"),
        n_aircraft(),
        mean_of("velocity"),
        mean_of("baro_altitude"),
    )
    # An unpartitioned window is safe with one row per hour (under 9,000 a year). Each row is
    # exploded to fill the gap that follows it.
    hour_window = Window.orderBy("hour")
    gap_end = coalesce(lead("hour").over(hour_window) - 1, col("hour"))
    count_columns = ["n_rows", "n_snapshots", "n_aircraft", "airborne", "grounded"]
    metrics = struct(*count_columns, "mean_velocity", "mean_baro_altitude")
    return (
        observed.withColumn("gap_end", gap_end)
        .select(metrics.alias("figures"), posexplode(sequence("hour", "gap_end")))
        .selectExpr("col AS hour", "if(pos = 0, figures, NULL) AS figures")
        .select("hour", hour_label("hour").alias("snapshot_hour"), "figures.*")
        .fillna(0, count_columns)
        .withColumn(
            "aircraft_change", col("n_aircraft") - lag("n_aircraft").over(hour_window)
        )
        .drop("hour")
    )


def top_countries_by_hour(states: DataFrame, k: int = 10) -> DataFrame:
    """Return each hour's top ``k`` countries by aircraft, with shares of the all-country total."""
    counts = (
        filter_with_address(states)
        .filter(col("origin_country").isNotNull())
        .select(hour_number(), "origin_country", ADDRESS)
        .filter(col("hour").isNotNull())
        .groupBy("hour", "origin_country")
        .agg(n_aircraft())
    )
    hour_totals = counts.groupBy("hour").agg(F.sum("n_aircraft").alias("total"))
    rank_window = Window.partitionBy("hour").orderBy(
        desc("n_aircraft"), "origin_country"
    )
    return (
        counts.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= k)
        .join(hour_totals, "hour")
        .select(
            hour_label("hour").alias("snapshot_hour"),
            "rank_no",
            "origin_country",
            "n_aircraft",
            try_divide("n_aircraft", "total").alias("hour_share"),
        )
    )


def country_day_totals(states: DataFrame) -> DataFrame:
    """Aggregate traffic by day and country, by day, by country and overall, labelled by ``grain``.

    States are pre-aggregated to one row per day, country and aircraft before the cube expands them.
    """
    dimensions = ["snapshot_date", "origin_country"]
    grains = lit(["day_country", "day", "country", "total"])
    return (
        states.withColumn("snapshot_date", utc_date("snapshot_time"))
        .groupBy(*dimensions, ADDRESS)
        .agg(*status_counts(), *partial_mean("velocity"))
        .cube(*dimensions)
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            *sum_counts("n_rows"),
            n_aircraft(),
            percentage(F.sum("airborne"), F.sum("n_rows")).alias("airborne_pct"),
            merged_mean("velocity"),
        )
        .select(
            "grain",
            *dimensions,
            "n_rows",
            "n_aircraft",
            "airborne_pct",
            "mean_velocity",
        )
    )


def snapshot_turnover(states: DataFrame) -> DataFrame:
    """Count aircraft per snapshot, with additions, removals and time since the previous one."""
    sightings = with_previous(
        states.select(ADDRESS, "snapshot_time").distinct(), [ADDRESS], "snapshot_time"
    )
    # Only the aircraft with the latest last_seen can have been in the previous snapshot.
    snapshots = (
        sightings.groupBy(
            "snapshot_time", col("previous.snapshot_time").alias("last_seen")
        )
        .agg(count(ADDRESS).alias("aircraft"))
        .groupBy("snapshot_time")
        .agg(
            F.sum("aircraft").alias("n_aircraft"),
            F.max("last_seen").alias("most_recent"),
            max_by("aircraft", "last_seen").alias("recent_aircraft"),
        )
    )
    previous_time = col("previous.snapshot_time")
    n_retained = when(
        col("most_recent") == previous_time, col("recent_aircraft")
    ).otherwise(0)
    return with_previous(snapshots, [], "snapshot_time", ["n_aircraft"]).select(
        "snapshot_time",
        "n_aircraft",
        (col("n_aircraft") - n_retained).alias("appeared"),
        (coalesce("previous.n_aircraft", lit(0)) - n_retained).alias("vanished"),
        seconds_between(previous_time, "snapshot_time").alias("gap_seconds"),
    )
