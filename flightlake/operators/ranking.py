"""Top-k and mode aggregations. Ties are always broken in favour of the lowest value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from flightlake.functions import ColumnOrName, as_column
from flightlake.operators.columns import add_missing_columns


def row_count(weight: str | None = None) -> Column:
    """Return a row count aggregate, optionally weighted by the ``weight`` column."""
    return coalesce(F.sum(weight), lit(0)) if weight else F.count("*")


def top_values(
    df: DataFrame,
    column: str,
    k: int,
    *,
    include_null: bool = False,
    weight: str | None = None
) -> DataFrame:
    """Return the ``k`` most frequent values with their ``rank_no`` and ``n_rows``."""
    sort_order = [desc("n_rows"), asc_nulls_last(column)]
    filtered = df if include_null else df.filter(col(column).isNotNull())
    top_k = (
        filtered.groupBy(column)
        .agg(row_count(weight).alias("n_rows"))
        .orderBy(*sort_order)
        .limit(k)
    )
    return top_k.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*"
    )


def mode_from_counts(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return an aggregate for the most frequent non-null value, given precomputed value counts.

    Spark's ``mode`` holds all distinct values of a group in one task's memory; this holds only one.
    """
    value = as_column(value)
    return min_by(value, when(value.isNotNull(), struct(-as_column(count), value)))


def most_frequent(df: DataFrame, column: str, default: str | None = None) -> DataFrame:
    """Return one row with the column's mode, or ``default`` if it has no values or is missing."""
    counts = (
        add_missing_columns(df, [column])
        .groupBy(column)
        .agg(F.count("*").alias("_rows"))
    )
    return counts.agg(
        coalesce(mode_from_counts(column, "_rows"), lit(default)).alias(column)
    )
