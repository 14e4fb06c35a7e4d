"""Time-ordered operations per key: previous rows, version history, sessions and as-of joins.

A window partitioned by key alone would sort the key's entire history in one task. These operators
split each history into time blocks, process each block separately, and carry only one row per block
across block boundaries. Keys must be non-null unless an operator states otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from flightlake.functions import quoted
from flightlake.functions.times import DAY, HOUR, period_number, seconds_between
from flightlake.operators.joins import lookup
from flightlake.sources.storage import materialize

_FIRST_BLOCK = -(2**63)


def with_previous(
    df: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add a ``previous`` struct with the time and columns of the key's preceding row, at any gap.

    Requires at most one row per key and second. Null is treated as a regular key value.
    """
    row = struct(time, *columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(time)
    full_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged = df.withColumn("_block", _time_block(time, DAY)).withColumns(
        {
            "previous": lag(row).over(block_window),
            "_closing": last(row).over(full_frame),
        }
    )
    is_first_in_block = col("previous").isNull()
    key_window = Window.partitionBy(*keys).orderBy("_block")
    first_rows = lagged.filter(is_first_in_block).withColumn(
        "previous", lag("_closing").over(key_window)
    )
    return (
        lagged.filter(~is_first_in_block)
        .unionByName(first_rows)
        .drop("_block", "_closing")
    )


def with_previous_within_gap(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Sequence[str],
    max_gap_seconds: int,
) -> DataFrame:
    """Add ``previous`` and ``gap_seconds``, or nulls if the gap exceeds ``max_gap_seconds``.

    Cheaper than ``with_previous``, because rows at the end of each block are simply copied into the
    next one. Requires at most one row per key and second.
    """
    block_seconds = max(DAY, max_gap_seconds)
    source_block = _time_block(time, block_seconds)
    last_block = floor((unix_seconds(time) + max_gap_seconds) / block_seconds)
    block_window = Window.partitionBy(*keys, "_block").orderBy(time)
    previous = lag(struct(time, *columns)).over(block_window)
    gap = seconds_between(f"previous.{time}", time)
    return (
        df.withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumn("previous", previous)
        .filter(col("_block") == source_block)
        .withColumn("previous", when(gap <= max_gap_seconds, col("previous")))
        .withColumn("gap_seconds", gap)
        .drop("_block")
    )


def time_slot(time: str, max_gap_seconds: int) -> Column:
    """Return the ``slot`` column: a time bucket too short to contain a session boundary."""
    return period_number(time, max_gap_seconds).alias("slot")


def distinct_times_in_slot(time: str) -> Column:
    """Return an aggregate counting a slot's distinct whole-second times, which form a small set."""
    return array_size(collect_set(time)).cast("long")


def sessionize_slots(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    max_gap_seconds: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate rows by key and ``time_slot``, and assign a session number to each slot.

    A gap longer than ``max_gap_seconds`` ends a session. Each slot has ``session_no`` (starting at
    1 per key), ``start_time``, ``end_time``, ``n_snapshots`` (distinct times) and the given
    aggregates. With half-hour slots, a key produces at most 48 rows per day.
    """
    key_window = Window.partitionBy(*keys).orderBy("slot")
    gap = seconds_between(lag("end_time").over(key_window), "start_time")
    return (
        df.groupBy(*keys, time_slot(time, max_gap_seconds))
        .agg(
            F.min(time).alias("start_time"),
            F.max(time).alias("end_time"),
            distinct_times_in_slot(time).alias("n_snapshots"),
            *aggregates,
        )
        .withColumn("_opens", when(gap <= max_gap_seconds, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(key_window).cast("int"))
        .drop("_opens")
    )


def sessions(slots: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Roll up ``sessionize_slots`` output to one row per session, with its times and aggregates."""
    return slots.groupBy(*keys, "session_no").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("n_snapshots").alias("n_snapshots"),
        *aggregates,
    )


def build_version_history(
    changes: DataFrame, key: str, time: str, columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no``, ``valid_from`` and ``valid_to``.

    Each change must be a full record, with at most one per key and time. Null times sort first.
    Consecutive duplicates do not start a new version.
    """
    record = struct(*columns)
    block_window = Window.partitionBy(key, "_block").orderBy(time)
    runs = (
        changes.select(
            key, time, _time_block(time, HOUR).alias("_block"), record.alias("entry")
        )
        .withColumn(
            "_repeats", lag("entry").over(block_window).eqNullSafe(col("entry"))
        )
        .filter(~col("_repeats"))
        .withColumns(
            {
                "run_no": row_number().over(block_window),
                "run_end": lead(time).over(block_window),
            }
        )
    )

    # Only a block's first run can continue an existing version: the previous block's last one.
    key_window = Window.partitionBy(key).orderBy("_block")
    key_window_desc = Window.partitionBy(key).orderBy(desc("_block"))
    continues_version = lag("closing").over(key_window).eqNullSafe(col("opening"))
    first_start = when(col("continues"), col("second_start")).otherwise(col("start"))
    n_new_versions = col("runs") - col("continues").cast("int")
    blocks = (
        runs.groupBy(key, "_block")
        .agg(
            count("*").alias("runs"),
            min_by("entry", "run_no").alias("opening"),
            max_by("entry", "run_no").alias("closing"),
            F.min(time).alias("start"),
            F.min("run_end").alias("second_start"),
        )
        .withColumn("continues", continues_version)
        .select(
            key,
            "_block",
            "continues",
            (F.sum(n_new_versions).over(key_window) - col("runs")).alias("offset"),
            F.min(first_start)
            .over(key_window_desc.rowsBetween(Window.unboundedPreceding, -1))
            .alias("next_start"),
        )
    )
    return (
        runs.join(blocks, [key, "_block"])
        .filter("run_no > 1 OR NOT continues")
        .select(
            key,
            (col("offset") + col("run_no")).cast("int").alias("version_no"),
            col(time).alias("valid_from"),
            coalesce("run_end", "next_start").alias("valid_to"),
            "entry.*",
        )
    )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_time: str,
    change_time: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Left join each event to the latest change for its key at or before the event time.

    Event times must be whole seconds. A change with a null time applies from the beginning. Ties on
    change time are resolved by the highest ``tie_break``. Null keys never match.

    Each key's history is split into intervals ending at the next change or hour with events. An
    event is compared only with the intervals in its hour: usually one, and at most one per second.
    """
    columns = [name for name in changes.columns if name not in (key, change_time)]
    effective_seconds = unix_seconds(
        col(change_time) + expr("INTERVAL 999999 MICROSECONDS")
    )
    effective_changes = (
        changes.filter(col(key).isNotNull())
        .groupBy(key, timestamp_seconds(effective_seconds).alias("_from"))
        .agg(max_by(struct(*columns), struct(change_time, *tie_break)).alias("_change"))
    )
    hour_start = timestamp_seconds(period_number(event_time, HOUR) * HOUR)
    hours = events.select(key, hour_start.alias("_from")).dropna().distinct()
    intervals = _forward_fill(
        hours.unionByName(effective_changes, allowMissingColumns=True), key
    )

    def build_join_key(time: str) -> Column:
        return struct(key, _time_block(time, HOUR).alias("hour")).alias("_slot")

    intervals = materialize(
        intervals.select(build_join_key("_from"), "_from", "_to", "_current.*")
    )
    in_interval = (
        f"_from <= {quoted(event_time)} AND (_to IS NULL OR {quoted(event_time)} < _to)"
    )
    joined = lookup(
        events.select("*", build_join_key(event_time)),
        intervals,
        "_slot",
        where=in_interval,
    )
    return joined.drop("_slot", "_from", "_to")


def _forward_fill(timeline: DataFrame, key: str) -> DataFrame:
    """Forward-fill ``_change`` as ``_current`` on dated rows; ``_to`` is the next row's time."""
    timeline = timeline.withColumn("_block", _time_block("_from", DAY))
    is_change = col("_change").isNotNull()
    prior_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        timeline.groupBy(key, "_block")
        .agg(max_by("_change", when(is_change, struct("_from"))).alias("_change"))
        .withColumn("_change", last("_change", ignorenulls=True).over(prior_blocks))
        .filter(is_change)
    )
    block_window = Window.partitionBy(key, "_block").orderBy("_from", is_change.desc())
    running_frame = block_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        timeline.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "_current": last("_change", ignorenulls=True).over(running_frame),
                "_to": lead("_from").over(block_window),
            }
        )
        .dropna(subset=["_from", "_current"])
    )


def _time_block(time: str, seconds: int) -> Column:
    return coalesce(period_number(time, seconds), lit(_FIRST_BLOCK))
