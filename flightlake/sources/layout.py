"""Partitioning helpers for expensive per-row transformations and partitioned writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, spark_partition_id

# A shuffle-free write may produce this many files per task, plus this many per table partition.
_FILES_ALLOWED = 3


def spread(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition across all cores if the input has fewer partitions than there are cores.

    A compressed text file is often a single split, and parsing a row costs more than shuffling it.
    Shuffle output is left to adaptive query execution (AQE).
    """
    # Getting the partition count of an adaptive plan would trigger its execution.
    if (
        df.isStreaming
        or df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan"
    ):
        return df
    return (
        df
        if df.rdd.getNumPartitions() >= _default_parallelism(df)
        else df.repartition(_default_parallelism(df), id_column)
    )


def is_clustered(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether a shuffle-free write would use at least half the cores and produce few files.

    This is true of a long history stored in time order. Only the partition columns are scanned.
    """
    min_tasks = _default_parallelism(df) / 2
    task_partitions_df = df.select(spark_partition_id(), F.hash(*partition_by)).toDF(
        "task", "folder"
    )
    if task_partitions_df.rdd.getNumPartitions() < min_tasks:
        return False
    num_files, num_tasks, num_partitions = (
        task_partitions_df.distinct()
        .agg(count("*"), *map(approx_count_distinct, task_partitions_df.columns))
        .first()
    )
    return num_tasks >= min_tasks and num_files <= _FILES_ALLOWED * (
        num_tasks + num_partitions
    )


def rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns. Unlike a repartition, this splits skewed partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
