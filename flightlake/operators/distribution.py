"""Quantiles and histograms of numeric columns. Only finite values are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    ln,
    percentile_approx,
    posexplode,
    signum,
    struct,
    try_divide,
    when,
)

from flightlake.functions.numbers import is_finite
from flightlake.sources.storage import materialize

# Maximum number of distinct values per group to rank without bucketing first.
VALUES_PER_TASK = 250_000
# Buckets per factor of e, from coarse to fine. The final refinement, from the finest bucket to
# individual doubles, is about as large as the step between these two: a factor of 1-2 million.
_BUCKET_RESOLUTIONS = (2.0**12, 2.0**32)
# Shifts the logarithm of the smallest positive double above zero.
_LOG_OFFSET = 746


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute exact quantiles with linear interpolation.

    Returns the ``by`` columns, ``probability``, ``quantile`` and ``n_values``. Groups with no
    finite values are omitted.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function
    counts distinct values in one pass and ranks them directly only if cardinality is low. Otherwise
    it locates the coarse bucket containing each target rank and iteratively refines that bucket.
    """
    value_counts = materialize(
        df.filter(is_finite(column))
        .groupBy(*by, col(column).cast("double").alias("_value"))
        .agg(count("*").alias("rows"))
        # Wrap the grouping keys in a struct to make joins on them null-safe.
        .select(
            struct(lit(0), *by).alias("group"), col("_value").alias("value"), "rows"
        )
    )
    large_groups = (
        value_counts.groupBy("group").count().filter(col("count") > values_per_task)
    )
    resolutions = () if large_groups.isEmpty() else _BUCKET_RESOLUTIONS
    levels = [
        *(_log_bucket("value", resolution) for resolution in resolutions),
        col("value"),
    ]

    buckets = value_counts.groupBy("group", levels[0].alias("band")).agg(
        F.sum("rows").alias("rows")
    )
    target_buckets = _locate_rank_buckets(
        _with_target_ranks(_with_rows_below(buckets, ["group"]), probabilities)
    )
    rank_keys = ["group", "probability", "n_values", "is_upper", "fraction", "rank"]
    for coarse_level, fine_level in zip(levels, levels[1:]):
        buckets = (
            value_counts.withColumn("band", coarse_level)
            .join(target_buckets, ["group", "band"])
            .groupBy(*rank_keys, fine_level.alias("band"))
            .agg(F.sum("rows").alias("rows"))
        )
        target_buckets = _locate_rank_buckets(_with_rows_below(buckets, rank_keys))

    lower = F.min("band")
    upper = F.max("band")
    fraction = F.max("fraction")
    quantile = when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
    return (
        target_buckets.groupBy("group", "probability", "n_values")
        .agg(quantile.alias("quantile"))
        .select(*[f"group.{key}" for key in by], "probability", "quantile", "n_values")
    )


def _log_bucket(column: str, resolution: float) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in the value."""
    magnitude = floor((ln(F.abs(column)) + _LOG_OFFSET) * resolution)
    return coalesce(signum(column) * magnitude, lit(0.0))


def _with_rows_below(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets.withColumn(
        "below", F.sum("rows").over(cumulative_window) - col("rows")
    )


def _with_target_ranks(buckets: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Pair each bucket with the zero-based lower and upper ranks of each quantile."""
    position = col("probability") * (col("n_values") - 1)
    return (
        buckets.withColumn("n_values", F.sum("rows").over(Window.partitionBy("group")))
        .withColumn("probability", explode(lit(_validate_probabilities(probabilities))))
        .withColumn("is_upper", explode(lit([False, True])))
        .withColumns(
            {
                "fraction": position - floor(position),
                "rank": when(col("is_upper"), ceil(position)).otherwise(
                    floor(position)
                ),
            }
        )
    )


def _locate_rank_buckets(buckets: DataFrame) -> DataFrame:
    """Select the bucket containing each rank and make the rank relative to that bucket."""
    return (
        buckets.withColumn("rank", col("rank") - col("below"))
        .filter("rank >= 0 AND rank < rows")
        .drop("below", "rows")
    )


def approximate_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], rank_error: float
) -> DataFrame:
    """Return each ``probability``, its approximate quantile and ``n_values``.

    Each quantile is an observed value whose relative rank is within ``rank_error`` of the
    probability. Runs in one pass and shuffles only a small sketch per task.
    """
    probability_array = lit(_validate_probabilities(probabilities))
    # Merging sketches loses some precision, so use a higher accuracy than requested.
    accuracy = int(10 / rank_error)
    return (
        df.filter(is_finite(column))
        .agg(
            percentile_approx(column, probability_array, accuracy).alias("values"),
            count("*").alias("n_values"),
        )
        .select("*", posexplode(probability_array).alias("index", "probability"))
        .select("probability", get("values", "index").alias(column), "n_values")
    )


def _validate_probabilities(probabilities: Sequence[float]) -> list[float]:
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities
    ):
        raise ValueError(f"expected probabilities from 0 to 1, got {probabilities}")
    return sorted({float(probability) for probability in probabilities})


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum, including empty bins.

    The last bin includes its upper edge. If all values are equal, the range is one unit wide.
    Returns no rows if there are no finite values.
    """
    finite_rows = df.filter(is_finite(column))
    low, high = finite_rows.agg(F.min(column), F.max(column)).first()
    bin_count = 0 if low is None else bins
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5

    position = 1 + try_divide(bins * (col(column) - low), lit(high - low))
    binned = finite_rows.select(least(floor(position), lit(bins)), lit(1)).toDF(
        "bin", "n"
    )
    zero_counts = df.sparkSession.range(1, bin_count + 1, numPartitions=1).select(
        "id", lit(0)
    )
    lower_edge = low + (col("bin") - 1) * (high - low) / bins
    return (
        binned.union(zero_counts)
        .groupBy("bin")
        .agg(F.sum("n").alias("n_rows"))
        .select(
            col("bin").cast("int").alias("bin_no"),
            lower_edge.alias("bin_low"),
            (lower_edge + (high - low) / bins).alias("bin_high"),
            "n_rows",
        )
    )
