"""Storage locations and schemas of the lake's tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlake import schemas
from flightlake.errors import MissingTableError
from flightlake.plans.layers import latest_snapshot
from flightlake.schemas import TIMESTAMP, LONG, STRING, build_schema
from flightlake.sources.exports import read_csv_export
from flightlake.sources.storage import join_path, create_temp_dir
from flightlake.sources.tables import (
    DailyPartitionedTable,
    AtomicSwapTable,
    Table,
    read_table,
)

HOURLY_PARTITION_COLUMNS = ("snapshot_hour",)

# Stored states include lineage columns: `response_id` identifies the landed response, if any, and
# `load_id` identifies the write that ingested them into Bronze.
STORED_BRONZE_STATES = build_schema(
    schemas.BRONZE_STATES,
    response_id=LONG,
    load_id=STRING,
    snapshot_time=TIMESTAMP,
    snapshot_hour=STRING,
)
STORED_SILVER_STATES = build_schema(schemas.SILVER_STATES, load_id=STRING)


@dataclass(frozen=True)
class Lake:
    """A data lake with Bronze, Silver and Gold roots, which may be on different storage systems.

    Emergency reports are partitioned by aircraft into ``address_buckets`` buckets, so a batch reads
    only the buckets it affects. Do not change the bucket count for an existing lake.
    """

    spark: SparkSession
    bronze_root: str
    silver_root: str
    gold_root: str
    address_buckets: int = 32

    @classmethod
    def at(cls, spark: SparkSession, root: str, **options: int) -> Self:
        """Return a lake with all three layers under one root."""
        roots = [join_path(root, layer) for layer in ("bronze", "silver", "gold")]
        return cls(spark, *roots, **options)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty lake in shared temporary storage that lasts until the application ends."""
        return cls.at(spark, create_temp_dir(spark))

    @property
    def bronze_aircraft(self) -> Table:
        """The latest registry download, with all source columns stored as strings."""
        return AtomicSwapTable.at(self.spark, join_path(self.bronze_root, "aircraft"))

    @property
    def bronze_states(self) -> Table:
        """All state vectors as received."""
        path = join_path(self.bronze_root, "states")
        return Table(self.spark, path, STORED_BRONZE_STATES, HOURLY_PARTITION_COLUMNS)

    @property
    def unreadable_responses(self) -> Table:
        """Landed responses that produced no states because they failed or were corrupt."""
        schema = build_schema(response_id=LONG, fetched_at=TIMESTAMP, status=STRING)
        return Table(
            self.spark, join_path(self.bronze_root, "unreadable_responses"), schema
        )

    @property
    def loaded_responses(self) -> Table:
        """Responses that scheduled runs have already ingested and do not need to parse again."""
        schema = build_schema(response_id=LONG, fetched_at=TIMESTAMP)
        return Table(
            self.spark, join_path(self.bronze_root, "loaded_responses"), schema
        )

    @property
    def pending_hours(self) -> Table:
        """Bronze hours written since the last Silver sync. If absent, any hour may be pending."""
        schema = build_schema(snapshot_hour=STRING)
        return Table(self.spark, join_path(self.bronze_root, "pending_hours"), schema)

    @property
    def ambiguous_states(self) -> Table:
        """Corrections quarantined because more than one matched the same stored state."""
        path = join_path(self.bronze_root, "ambiguous_states")
        return Table(self.spark, path, schemas.BRONZE_STATES)

    @property
    def silver_aircraft(self) -> Table:
        """The typed registry, with one record per address."""
        path = join_path(self.silver_root, "aircraft")
        return AtomicSwapTable.at(self.spark, path, schemas.SILVER_AIRCRAFT)

    @property
    def silver_states(self) -> Table:
        """The typed state history."""
        path = join_path(self.silver_root, "states")
        return Table(self.spark, path, STORED_SILVER_STATES, HOURLY_PARTITION_COLUMNS)

    @property
    def gold_states(self) -> DailyPartitionedTable:
        """The history enriched with the current registry, in the layout of its last rebuild."""
        return DailyPartitionedTable(
            self.spark, join_path(self.gold_root, "daily_states")
        )

    @property
    def gold_aircraft(self) -> Table:
        """The registry used to enrich Gold. A row with a null address marks an incomplete write."""
        path = join_path(self.gold_root, "aircraft")
        return AtomicSwapTable.at(self.spark, path, schemas.SILVER_AIRCRAFT)

    def silver_table(self, name: str) -> Table:
        """Return an additional Silver table by name, such as the registry version history."""
        return Table(self.spark, join_path(self.silver_root, name))

    def report(self, name: str) -> Table:
        """Return a small table of metrics for the latest audited run."""
        return Table(self.spark, join_path(self.gold_root, "reports", name))

    def export_path(self, file_format: str) -> str:
        """Return the Gold export directory for a file format."""
        return join_path(self.gold_root, "exports", file_format)

    def read_hours(
        self, first: str | None = None, last: str | None = None
    ) -> DataFrame:
        """Read the Silver states for an inclusive range of hours (``yyyy-MM-dd-HH``).

        Either bound may be omitted. Partitions outside the range are neither read nor listed.
        """
        table = self.silver_states
        if not table.exists():
            raise MissingTableError(f"no table at {table.path}")
        first, last = first or "0000-01-01-00", last or "9999-12-31-23"
        states = table.read_partitions(
            hour for hour in table.partitions() if first <= hour <= last
        )
        in_range = col("snapshot_hour").between(first, last)
        return states.filter(in_range).selectExpr(*schemas.SILVER_STATES.names)

    def read_latest(self) -> DataFrame:
        """Read the latest snapshot of Silver states, scanning only the last hourly partition."""
        return latest_snapshot(
            self.read_hours(max(self.silver_states.partitions(), default=None))
        )

    def read_export(self, file_format: str) -> DataFrame:
        """Read a Gold export as an external consumer would see it."""
        path = self.export_path(file_format)
        if file_format == "csv":
            return read_csv_export(self.spark, path, self.gold_states.read().schema)
        return read_table(self.spark, path)
