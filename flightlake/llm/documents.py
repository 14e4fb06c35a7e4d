"""Shared Spark helpers for the document operators: unique row keys and checkpointing."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from flightlake.session import default_settings
from flightlake.sources.storage import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def wrap_with_key(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Wrap each row in a ``row`` struct and add a unique ``key`` that follows the id order.

    Nesting prevents name collisions with columns added by operators. If the ids are unique and
    non-null, they are used as keys. Otherwise the rows are sorted, assigned surrogate keys and
    checkpointed.
    """
    keyed_df = df.select(
        col(id_column).cast("long").alias("key"), struct("*").alias("row")
    )
    row_count, distinct_key_count = keyed_df.select(
        count("*"), count_distinct("key")
    ).first()
    if row_count == distinct_key_count:
        return keyed_df
    # Break ties by input partition id so the sort can spread duplicate rows across tasks.
    sorted_df = keyed_df.withColumn("origin", spark_partition_id()).orderBy(
        asc_nulls_last("key"), xxhash64(col("row").cast("string")), "origin"
    )
    return settled(sorted_df.select(monotonically_increasing_id().alias("key"), "row"))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``key``, ``doc_id`` and ``text`` (empty if null) from ``wrap_with_key`` output."""
    doc_id = col("row.doc_id").cast("long").alias("doc_id")
    return documents.select("key", doc_id, or_empty("row.text").alias("text"))


def unwrap_rows(documents: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct. Results replace columns of the same name or are appended."""
    columns = {
        name.lower(): col("row").getField(name).alias(name)
        for name in documents.schema["row"].dataType.names
    }
    columns |= {name: value.alias(name) for name, value in results.items()}
    return documents.select(*columns.values())


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared workspace and delete its upstream shuffle files.

    Peak disk usage for a chain of checkpoints is that of the largest step, not the sum of all.
    """
    with shuffle_cleanup(df.sparkSession):
        # Spark reads the setting when a DataFrame is created, so create a new one here.
        return materialize(df.select("*"))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which new DataFrames delete their shuffle files once computed."""
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)
