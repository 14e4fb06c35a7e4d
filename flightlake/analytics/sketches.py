"""Approximate aggregations using fixed-size sketches, for histories too large to recount."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    substring_index,
    xxhash64,
)

from flightlake.analytics.measures import filter_with_address, hour_number, n_rows
from flightlake.functions.times import hour_label
from flightlake.schemas import ADDRESS

# 2**14 registers: about 8 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def hourly_aircraft_sketches(states: DataFrame) -> DataFrame:
    """Return hourly row counts and HyperLogLog address sketches for states with an address."""
    # Hash the address first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(ADDRESS), _SKETCH_BITS)
    return (
        filter_with_address(states)
        .groupBy(hour_number())
        .agg(n_rows(), sketch.alias("sketch"))
        .select(hour_label("hour").alias("snapshot_hour"), "n_rows", "sketch")
    )


def distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per hour, per day and overall by merging hourly sketches."""
    periods = create_map(
        *(lit("hour"), col("snapshot_hour")),
        *(lit("day"), substring_index("snapshot_hour", "-", 3)),
        *(lit("total"), lit("all")),
    )
    return (
        sketches.select(
            "n_rows", "sketch", explode(periods).alias("grain", "period_key")
        )
        .groupBy("grain", "period_key")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_aircraft"),
        )
    )


def frequent_callsigns(
    states: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find call signs with a relative frequency of at least ``min_share``, in a single pass.

    Both parameters are fractions of the states that have a call sign. Counts are accurate to within
    ``max_error``, and no call sign with a frequency below ``min_share - max_error`` is returned.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the slack must be positive and less than the share")
    threshold = min_share - max_error / 2
    # The sketch's count error is at most 3.5 / capacity, which is below max_error / 2.
    k = math.ceil(1 / (min_share - max_error))
    capacity = math.ceil(8 / max_error)
    top_k = call_function("approx_top_k", "callsign", lit(k), lit(max(capacity, k)))
    return (
        states.filter(col("callsign") != "")
        .agg(top_k.alias("leaders"), count("*").alias("total_rows"))
        .select(inline("leaders").alias("callsign", "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= col("total_rows") * threshold)
    )
