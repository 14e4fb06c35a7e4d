"""Gold star schema for dashboards: hourly facts with hour, aircraft and country dimensions."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from flightlake.analytics.measures import hour_number, n_rows
from flightlake.functions.times import date_of_day, hour_label
from flightlake.operators.joins import lookup
from flightlake.plans.lake import Lake
from flightlake.schemas import ADDRESS, DESCRIPTION_FIELDS
from flightlake.session import run_concurrently
from flightlake.sources.storage import join_path, materialize
from flightlake.sources.tables import AtomicSwapTable, Table

MEASURES = ("n_rows", "airborne", "grounded", "n_velocity", "sum_velocity")
# Dimensions with surrogate keys. Each lists its natural key first, followed by its attributes.
_DIMENSION_COLUMNS = {
    "aircraft": (ADDRESS, *DESCRIPTION_FIELDS),
    "country": ("origin_country",),
}


@dataclass(frozen=True)
class Dashboard:
    """The fact table and three dimension tables published from a lake."""

    lake: Lake

    def table(self, name: str) -> Table:
        """Return the ``facts`` table or the ``hour``, ``aircraft`` or ``country`` dimension."""
        return AtomicSwapTable.at(
            self.lake.spark, join_path(self.lake.gold_root, "dashboard", name)
        )

    def publish(self) -> None:
        """Rebuild the fact table from a single scan of the stored Gold table.

        Dimension members keep their keys and are never deleted. Dimensions are written first to
        preserve referential integrity if publishing is interrupted. The hour key is the number of
        hours since the Unix epoch.
        """
        dim_columns = [
            column for columns in _DIMENSION_COLUMNS.values() for column in columns
        ]
        facts = materialize(
            self.lake.gold_states.read()
            .groupBy(hour_number(), *dim_columns)
            .agg(
                n_rows(),
                count_if(~col("on_ground")).alias("airborne"),
                count_if("on_ground").alias("grounded"),
                count("velocity").alias("n_velocity"),
                zeroifnull(F.sum("velocity")).alias("sum_velocity"),
            )
            .withColumnRenamed("hour", "hour_key")
        )
        upserts = [
            partial(self._add_members, name, facts) for name in _DIMENSION_COLUMNS
        ]
        run_concurrently(self.lake.spark, partial(self._add_hours, facts), *upserts)
        for name, (column, *_) in _DIMENSION_COLUMNS.items():
            natural_key = struct(column).alias("member")
            keys = self.table(name).read().select(natural_key, f"{name}_key")
            facts = lookup(facts.select("*", natural_key), keys, "member").drop(
                "member"
            )
        keys = [f"{name}_key" for name in ("hour", *_DIMENSION_COLUMNS)]
        self.table("facts").replace(facts.select(*keys, *MEASURES))

    def read(self) -> DataFrame:
        """Return the stored fact table joined to its dimensions."""
        joined = self.table("facts").read()
        for name in ("hour", *_DIMENSION_COLUMNS):
            joined = lookup(joined, self.table(name).read(), f"{name}_key")
        dim_columns = [
            c
            for name, columns in _DIMENSION_COLUMNS.items()
            for c in (f"{name}_key", *columns)
        ]
        return joined.select("snapshot_hour", "snapshot_date", *dim_columns, *MEASURES)

    def _add_hours(self, facts: DataFrame) -> None:
        table = self.table("hour")
        hours = facts.select("hour_key")
        if table.exists():
            hours = hours.union(table.read().select("hour_key"))
        day = date_of_day(floor(col("hour_key") / 24))
        attributes = {"snapshot_hour": hour_label("hour_key"), "snapshot_date": day}
        table.replace(hours.distinct().withColumns(attributes))

    def _add_members(self, name: str, facts: DataFrame) -> None:
        """Upsert dimension members, assigning new ones surrogate keys above the current maximum.

        A null natural key is treated as a regular member.
        """
        table = self.table(name)
        surrogate_key = f"{name}_key"
        columns = _DIMENSION_COLUMNS[name]
        incoming = facts.select(*columns).distinct()
        existing = (
            table.read()
            if table.exists()
            else incoming.selectExpr(f"0L {surrogate_key}", "*").limit(0)
        )
        (max_key,) = existing.agg(zeroifnull(F.max(surrogate_key))).first()
        natural_key = struct(columns[0]).alias("member")
        record = struct(*columns)
        joined = incoming.select(natural_key, record.alias("now")).join(
            existing.select(natural_key, surrogate_key, record.alias("before")),
            "member",
            "full",
        )
        merged = joined.select(
            coalesce(surrogate_key, max_key + 1 + monotonically_increasing_id()).alias(
                surrogate_key
            ),
            coalesce("now", "before").alias("entry"),
        )
        table.replace(merged.select(surrogate_key, "entry.*"))
