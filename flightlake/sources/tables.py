"""Path-based Parquet tables.

Tables are plain directories that any tool can read. They assume a single writer and have no
transaction log, so the jobs that write them are designed to be safely rerun after a failure.
"""

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from flightlake.errors import MissingTableError
from flightlake.functions import quoted
from flightlake.functions.times import utc_date
from flightlake.session import default_settings
from flightlake.sources.layout import rebalance
from flightlake.sources.storage import join_path, list_directory, swapped_in

# The placeholder Spark uses in directory names for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a full table, raising ``MissingTableError`` if it does not exist."""
    if not _has_committed_output(list_directory(spark, path)):
        raise MissingTableError(f"no table at {path}")
    return _read_parquet(spark, path, schema, [path])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame for a missing table or partition. Spark optimizes it away."""
    return spark.createDataFrame([], schema).limit(0)


def write_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create or fully overwrite a table."""
    _write(rebalance(df, partition_by), path, partition_by, "overwrite")


def write_append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows without shuffling or deduplicating them."""
    _write(df, path, partition_by, "append")


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows to a partitioned table, rebalancing them into a few evenly sized files."""
    write_append(rebalance(df, partition_by), path, partition_by)


@dataclass(frozen=True)
class Table:
    """A table's path, schema and partitioning. If a schema is set, only its columns are written."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether a write has committed, ignoring leftovers from a failed first write."""
        return _has_committed_output(list_directory(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the full table."""
        return read_table(self.spark, self.path, self.schema)

    def files(self) -> DataFrame:
        """List each data file's ``path``, ``length`` and partition strings without opening it."""
        columns = [
            "path string",
            "modificationTime timestamp",
            "length bigint",
            "content binary",
        ]
        columns += [f"{quoted(name)} string" for name in self.partition_by]
        reader = self.spark.read.format("binaryFile").schema(", ".join(columns))
        with _table_settings(self.spark):
            return reader.load(self.path).drop("modificationTime", "content")

    def partitions(self) -> list[str]:
        """Return the existing values of the first partition column as strings."""
        return sorted(self._partition_folders())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct values of the first partition column in ``rows`` as strings."""
        values = (
            rows.select(col(self.partition_by[0]).cast("string")).distinct().collect()
        )
        return sorted({value or _NULL_PARTITION for (value,) in values})

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions. Unlike a filter, this avoids listing files in the others."""
        partition_paths = self._partition_folders()
        folders = [
            partition_paths[value] for value in partitions if value in partition_paths
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema or self.read().schema)
        return _read_parquet(self.spark, self.path, self.schema, folders)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must not be read from this table."""
        write_overwrite(self._conform(rows), self.path, self.partition_by)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with rows read from it, preserving the existing data on failure.

        The new rows are written to a staging directory and moved into place by ``swapped_in``.
        """
        with swapped_in(self.spark, self.path) as staging_path:
            write_append(self._conform(rows), staging_path, self.partition_by)
        self.spark.catalog.refreshByPath(self.path)

    def append(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Append rows. Set ``clustered`` to skip the shuffle if already grouped by partition."""
        write = write_append if clustered else write_partitioned
        write(self._conform(rows), self.path, self.partition_by)

    def replace_partitions(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Spark commits the new partitions after every task has succeeded, so the rows may be read
        from this table, and a failed job leaves it unchanged.
        """
        if not self.partition_by:
            raise ValueError(f"the table at {self.path} has no partitions to replace")
        if not self.exists():
            self.append(rows, clustered=clustered)
            return
        rows = rebalance(self._conform(rows), () if clustered else self.partition_by)
        _write(rows, self.path, self.partition_by, "overwrite", scope="dynamic")

    def empty_partitions(self, partitions: Iterable[str], schema: StructType) -> None:
        """Truncate the given existing partitions, leaving a schema-only file in each."""
        partition_paths = self._partition_folders()
        for value in partitions:
            write_overwrite(
                create_empty_df(self.spark, schema).drop(*self.partition_by),
                partition_paths[value],
            )

    def _conform(self, rows: DataFrame) -> DataFrame:
        if not self.schema:
            return rows
        rows = rows.selectExpr(*map(quoted, self.schema.names))
        types_match = rows.schema.simpleString() == self.schema.simpleString()
        return rows if types_match else rows.to(self.schema)

    def _partition_folders(self) -> dict[str, str]:
        prefix = f"{self.partition_by[0]}="
        return {
            unquote(name.removeprefix(prefix)): join_path(self.path, name)
            for name in list_directory(self.spark, self.path)
            if name.startswith(prefix)
        }


class AtomicSwapTable(Table):
    """An unpartitioned table that keeps its existing data until an overwrite has completed.

    A plain overwrite deletes the data first. To avoid that, rows are stored in a single partition
    directory, which Spark swaps after every task has succeeded. Overwriting with an empty DataFrame
    produces no partition to swap in, so the existing rows remain.
    """

    _COLUMN, _VALUE = "edition", "current"

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, schema: StructType | None = None
    ) -> Self:
        """Return the table rooted at ``folder``."""
        return cls(spark, join_path(folder, f"{cls._COLUMN}={cls._VALUE}"), schema)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be read from this table."""
        if not self.exists():
            self.append(rows)
            return
        edition_df = self._conform(rows).withColumn(self._COLUMN, lit(self._VALUE))
        _write(
            edition_df,
            self.path.rpartition("/")[0],
            [self._COLUMN],
            "overwrite",
            scope="dynamic",
        )

    rewrite = replace


@dataclass(frozen=True)
class DailyPartitionedTable(Table):
    """A table of state vectors partitioned by the UTC date of ``snapshot_time``.

    The partition column is derived on write and dropped on read, so callers never see it.
    """

    partition_by: tuple[str, ...] = ("snapshot_date",)

    def read(self) -> DataFrame:
        """Read the full table without the partition column."""
        return super().read().drop(*self.partition_by)

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given date partitions, each formatted as ``yyyy-MM-dd``."""
        return super().read_partitions(partitions).drop(*self.partition_by)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct UTC snapshot dates in ``rows``."""
        return super().partitions_of(self._conform(rows))

    def replace_days(
        self, rows: DataFrame, days: Iterable[str], *, clustered: bool
    ) -> None:
        """Overwrite the table with ``rows``, which fall on ``days``, and truncate all other days.

        If writing the rows fails, the table is unchanged.
        """
        self.replace_partitions(rows, clustered=clustered)
        self.empty_partitions(set(self.partitions()) - set(days), rows.schema)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.partition_by[0], utc_date("snapshot_time"))


@dataclass(frozen=True)
class ChangeLog:
    """An append-only, merge-on-read table whose write cost depends only on the size of the change.

    ``current`` resolves the current rows from the log, which may be unordered and hold duplicates.
    """

    changes: AtomicSwapTable
    current: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the log and return the current rows."""
        return self.current(self.changes.read())

    def compact(self) -> None:
        """Remove superseded rows. Must not run concurrently with appends."""
        if self.changes.exists():
            self.changes.replace(self.read())


def _has_committed_output(names: Iterable[str]) -> bool:
    return any(name == "_SUCCESS" or not name.startswith(("_", ".")) for name in names)


def _read_parquet(
    spark: SparkSession, path: str, schema: StructType | None, folders: Sequence[str]
) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    with _table_settings(spark):
        return reader.option("basePath", path).parquet(*folders)


def _write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    scope: str = "static",
) -> None:
    writer = df.write.mode(mode).option("partitionOverwriteMode", scope)
    with _table_settings(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def _table_settings(spark: SparkSession) -> AbstractContextManager[None]:
    return default_settings(
        spark,
        {
            # The default, INT96, has no statistics, which prevents data skipping on timestamps.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Each layer stores every state vector, and the default, Snappy, produces larger files.
            "spark.sql.parquet.compression.codec": "zstd",
            # Opening a file costs more than writing a small one, so parallelize even small loads.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
            # Rewrite cost scales with file size. With the default 4 MB open cost, Spark would
            # bin-pack small files by count and assign all of the largest ones to a single task.
            "spark.sql.files.openCostInBytes": "128k",
            # By default, a task sorts all its rows by partition, which spills on large inputs. With
            # concurrent writers, it sorts only the rows that remain once this limit is exceeded.
            "spark.sql.maxConcurrentOutputFileWriters": "16",
            # By default, partition discovery launches one listing task per directory.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
        },
    )
