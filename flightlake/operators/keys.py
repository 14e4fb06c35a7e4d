"""Key auditing, deduplication and key comparison between tables.

Keys are compared exactly, without trimming or case folding. All operations aggregate before
shuffling, so skewed keys add no extra cost.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from flightlake.functions.text import is_blank
from flightlake.operators.joins import lookup


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key. Blank keys are retained."""
    return df.filter(col(key).isNotNull())


def dedupe_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Deduplicate by key, keeping the first or last row according to ``order_by``.

    Nulls sort first. Ties are broken arbitrarily, so rows that tie on ``order_by`` should be
    exact duplicates.
    """
    direction = {"first": asc, "last": desc}[keep]
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*map(direction, order_by))
    )
    # Spark applies this limit in each task before the shuffle, so hot keys do not cause skew.
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def key_audit(df: DataFrame, key: str) -> DataFrame:
    """Return one row with counts of rows, null keys, blank keys, duplicate keys and surplus rows.

    The last two counts treat null as a regular key value.
    """
    key_count, key_col = col("count"), col(key)
    return (
        df.groupBy(key)
        .count()
        .agg(
            F.sum(key_count).alias("n_rows"),
            F.sum(when(key_col.isNull(), key_count)).alias("null_keys"),
            F.sum(when(is_blank(key_col.cast("string")), key_count)).alias(
                "blank_keys"
            ),
            count_if(key_count > 1).alias("repeated_keys"),
            F.sum(key_count - 1).alias("surplus_rows"),
        )
        .fillna(0)
    )


def find_duplicate_key_rows(
    df: DataFrame, key: str, then_by: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with a duplicate key, including null, along with their ``key_count``.

    Rows are sorted by key, nulls last. A unique ``then_by`` lets the sort split a hot key across
    partitions.
    """
    # Wrap the key in a struct for a null-safe join, since null struct fields compare equal.
    keyed = df.withColumn("_key", struct(key))
    duplicate_keys = (
        keyed.groupBy("_key").agg(count("*").alias("key_count")).filter("key_count > 1")
    )
    return (
        lookup(keyed, duplicate_keys, "_key", "inner")
        .drop("_key")
        .orderBy(asc_nulls_last(key), *then_by)
    )


def key_coverage(states: DataFrame, aircraft: DataFrame, key: str) -> DataFrame:
    """Return one row counting distinct non-null keys in each table, both, and ``states`` only."""
    in_states = col("seen")
    in_registry = col("listed")
    return _key_presence(states, aircraft, key).agg(
        count_if(in_states).alias("in_states"),
        count_if(in_registry).alias("in_registry"),
        count_if(in_states & in_registry).alias("in_both"),
        count_if(in_states & ~in_registry).alias("states_only"),
    )


def matched_keys(states: DataFrame, aircraft: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys present in both tables."""
    return _key_presence(states, aircraft, key).filter("seen AND listed").select(key)


def unmatched_keys(states: DataFrame, aircraft: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys present in ``states`` but not in ``aircraft``."""
    return (
        _key_presence(states, aircraft, key).filter("seen AND NOT listed").select(key)
    )


def _key_presence(states: DataFrame, aircraft: DataFrame, key: str) -> DataFrame:
    """Flag which tables contain each key, using one aggregation instead of a full outer join."""
    tagged_keys = states.select(key, lit(True).alias("is_state")).unionByName(
        aircraft.select(key, lit(False).alias("is_state"))
    )
    return (
        drop_null_keys(tagged_keys, key)
        .groupBy(key)
        .agg(
            bool_or("is_state").alias("seen"), bool_or(~col("is_state")).alias("listed")
        )
    )
