"""Filters, grouping keys and aggregate expressions shared by reports on states."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
)

from flightlake.functions.numbers import finite_or_null
from flightlake.functions.text import MISSING_AS_TEXT
from flightlake.functions.times import HOUR, period_number
from flightlake.schemas import ADDRESS


def filter_with_address(states: DataFrame) -> DataFrame:
    """Keep states with a non-null address."""
    return states.filter(col(ADDRESS).isNotNull())


def filter_joinable_states(states: DataFrame) -> DataFrame:
    """Keep states whose address is a usable registry join key (neither null nor ``nan``)."""
    return states.filter(~col(ADDRESS).isin(*MISSING_AS_TEXT))


def hour_number() -> Column:
    """Return the numeric snapshot ``hour``, which is cheaper to group by than its label."""
    return period_number("snapshot_time", HOUR).alias("hour")


def n_rows() -> Column:
    """Count rows, including duplicates, as ``n_rows``."""
    return count("*").alias("n_rows")


def n_aircraft() -> Column:
    """Count distinct non-null addresses as ``n_aircraft``."""
    return count_distinct(ADDRESS).alias("n_aircraft")


def status_counts() -> list[Column]:
    """Count ``n_rows``, ``airborne`` and ``grounded``. Null ``on_ground`` is neither status."""
    return [
        n_rows(),
        count_if(~col("on_ground")).alias("airborne"),
        count_if("on_ground").alias("grounded"),
    ]


def mean_of(measure: str) -> Column:
    """Return the mean of the finite values as ``mean_<measure>``."""
    return avg(finite_or_null(measure)).alias(f"mean_{measure}")


def max_of(measure: str) -> Column:
    """Return the maximum of the finite values as ``max_<measure>``."""
    return F.max(finite_or_null(measure)).alias(f"max_{measure}")


def partial_mean(measure: str) -> list[Column]:
    """Return the partial sum and count that ``merged_mean`` combines at a coarser grain."""
    value = finite_or_null(measure)
    return [
        F.sum(value).alias(f"{measure}_sum"),
        count(value).alias(f"{measure}_count"),
    ]


def merged_mean(measure: str) -> Column:
    """Combine finer-grained ``partial_mean`` aggregates into ``mean_<measure>``."""
    mean = try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))
    return mean.alias(f"mean_{measure}")


def sum_counts(*columns: str) -> list[Column]:
    """Sum pre-aggregated count columns, preserving their names and defaulting to zero."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in columns]
