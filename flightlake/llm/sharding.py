"""Split a corpus into shuffled shards, stratified by source. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from flightlake.functions import quoted
from flightlake.llm.documents import wrap_with_key, settled, unwrap_rows

# Number of sort key ranges per shuffle partition. Each range is sorted independently.
_RANGES_PER_PARTITION = 16


def assign_shards(
    docs: DataFrame, n_shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within that shard to every row.

    The rows of each stratum are ordered by a seeded hash and spaced evenly between 0 and 1. All
    rows are then sorted by that fraction and split into shards whose sizes differ by at most one.
    Every shard, and every contiguous range within one, thus represents each stratum proportionally.

    Null stratum values form their own stratum. Duplicate rows and null ids are assigned like any
    other row. With fewer rows than shards, some shards are empty. The result is independent of the
    input partitioning. Only keys are ranked; the other columns are shuffled once, in the final join.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_docs = wrap_with_key(docs)
    stratum_col = col(f"row.{quoted(stratum)}")
    hashed_keys = keyed_docs.select(
        "key",
        xxhash64(stratum_col, stratum_col.isNull()).alias("group"),
        _uniform(seed, "key").alias("fraction"),
    )
    # A per-stratum offset keeps small strata from colliding on the same fractions.
    fraction = (col("rank") + _uniform(seed, "group")) / col("total")
    spaced_keys = _with_group_rank(hashed_keys).select(
        "key", lit(0).alias("group"), fraction.alias("fraction")
    )
    assignments = _with_group_rank(settled(spaced_keys)).selectExpr(
        "key",
        f"int(rank * {n_shards} div total) AS shard",
        f"rank - (shard * total + {n_shards - 1}) div {n_shards} AS slot",
    )
    return unwrap_rows(
        keyed_docs.join(assignments, "key"), shard=col("shard"), slot=col("slot")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``shard=S/part=P`` partitions, each a single file of consecutive slots in order.

    Splitting into parts lets many tasks write a large shard. The path must not already exist.
    """
    parts = sharded.withColumn("part", expr(f"slot div {rows_per_file}"))
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.partitionBy("shard", "part").parquet(path)


def _uniform(seed: int, column: str) -> Column:
    """Hash the seed and column value to a deterministic, uniform number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), column), 11) / float(2**53)


def _with_group_rank(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` by ``fraction`` within each ``group``, and the group's ``total``.

    To avoid sending a whole group to one task, each range of fractions is ranked independently and
    then offset by the cumulative row count of the preceding ranges.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_id = floor(col("fraction") * (n_partitions * _RANGES_PER_PARTITION))
    df = df.withColumn("stretch", range_id)
    group_window = Window.partitionBy("group")
    counts = df.groupBy("group", "stretch").count()
    offsets = counts.select(
        "group",
        "stretch",
        (F.sum("count").over(group_window.orderBy("stretch")) - col("count")).alias(
            "start"
        ),
        F.sum("count").over(group_window).alias("total"),
    )
    local_rank = row_number().over(
        Window.partitionBy("group", "stretch").orderBy("fraction", "key")
    )
    return df.join(offsets, ["group", "stretch"]).withColumn(
        "rank", col("start") + local_rank - 1
    )
