"""Operations for merging source rows into a target table.

The match condition is a SQL predicate over the aliases ``source`` and ``target``. It must include
an equi-join condition; predicates that require a Cartesian product are rejected. It is evaluated on
the distinct values of the referenced columns, so duplicate keys cannot cause a join explosion.

``same_partition=True`` declares that the predicate only matches rows within the same partition.
The merge then reads and writes only the partitions present in the source.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from flightlake.errors import AmbiguousMergeError
from flightlake.functions import quoted
from flightlake.operators.joins import (
    broadcast_join,
    fits_broadcast,
    lookup,
    salted_join,
    split_by_keys,
)
from flightlake.sources.layout import rebalance
from flightlake.sources.storage import cached, materialize
from flightlake.sources.tables import Table


def null_safe_match_predicate(*columns: str) -> str:
    """Build a merge predicate that compares the given columns with null-safe equality."""
    return " AND ".join(
        f"source.{name} <=> target.{name}" for name in map(quoted, columns)
    )


def merge_insert_new(
    source: DataFrame, target: Table, predicate: str, *, same_partition: bool = False
) -> None:
    """Append source rows that match no target row, creating the table if it is missing.

    The merge is idempotent but does not deduplicate the source. Source rows are joined to the
    matched keys with ``lookup``, so hot keys do not cause skew.
    """
    if not target.exists():
        target.append(source)
        return
    with cached(source):
        target_df = _read_candidate_rows(source, target, same_partition)
        source_keys, target_keys = (
            _distinct_join_keys(df, predicate) for df in (source, target_df)
        )
        key = _key(source, predicate).alias("_source_key")
        matched = _join_on_predicate(source_keys, target_keys, predicate, "left_semi")
        with cached(
            matched.select(key, lit(True).alias("_is_stored"))
        ) as existing_keys:
            joined = lookup(source.select("*", key), existing_keys, "_source_key")
            inserts = joined.filter("_is_stored IS NULL")
            target.append(inserts.selectExpr(*map(quoted, target_df.columns)))


def merge_upsert(
    source: DataFrame,
    target: Table,
    predicate: str,
    *,
    same_partition: bool = False,
    ambiguous: Table | None = None,
) -> None:
    """Upsert the source: update all columns of matched rows and insert unmatched source rows.

    Multiple source rows matching one target row raise an error, unless an ``ambiguous`` table is
    given, in which case they are all quarantined there and not applied. A missing target is
    created. The target is not modified until the full result has been computed. It is not shuffled
    if the updates can be broadcast; otherwise only rows that may have an update are shuffled.
    """
    if not target.exists():
        target.append(source)
        return
    target_df = _read_candidate_rows(source, target, same_partition)
    candidates = materialize(_merge_candidates(source, target_df, predicate))

    ambiguous_rows = candidates.filter("is_ambiguous").select("_new.*")
    if ambiguous:
        _append_to_side_table(ambiguous_rows, ambiguous)
    elif not ambiguous_rows.isEmpty():
        raise AmbiguousMergeError(f"several source rows match one row of {target.path}")

    updates = candidates.filter("NOT is_ambiguous").select("_target_key", "_new")
    inserts = candidates.filter("is_ambiguous IS NULL").select("_new.*")
    keyed_target = target_df.withColumn("_target_key", _key(target_df, predicate))
    if fits_broadcast(updates):
        updated = _apply_updates(
            broadcast_join(keyed_target, updates, "_target_key"), target_df
        )
        merged = updated.union(rebalance(inserts, target.partition_by))
    else:
        possible_matches, unchanged = split_by_keys(
            keyed_target, updates, "_target_key"
        )
        updated = _apply_updates(
            salted_join(possible_matches, updates, "_target_key"), target_df
        )
        changed = rebalance(updated.union(inserts), target.partition_by)
        merged = unchanged.drop("_target_key").union(changed)

    if same_partition:
        target.replace_partitions(merged, clustered=True)
    else:
        target.rewrite(merged)


def merge_partitions(
    source: DataFrame,
    target: Table,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions present in the source with ``combine(existing_rows, source)``.

    Use this for tables with a unique key and custom conflict resolution.
    """
    if not target.exists():
        target.append(combine(target.read_partitions([]), source))
        return
    with cached(source):
        if affected_partitions := target.partitions_of(source):
            target.replace_partitions(
                combine(target.read_partitions(affected_partitions), source)
            )


def _merge_candidates(
    source: DataFrame, target_df: DataFrame, predicate: str
) -> DataFrame:
    """Return each source row as a ``_new`` struct, once per ``_target_key`` it updates.

    Rows that update nothing appear once, with ``is_ambiguous`` set to true if another source row
    matches the same target row, or to null if they match no target row.
    """
    source_keys = source.groupBy(*_referenced_columns(source, predicate)).agg(
        count("*").alias("_rows")
    )
    target_keys = _distinct_join_keys(target_df, predicate).withColumn(
        "_target_key", _key(target_df, predicate)
    )
    match_count = F.sum("_rows").over(Window.partitionBy("_target_key"))
    matches = materialize(
        _join_on_predicate(
            source_keys.withColumn("_source_key", _key(source, predicate)),
            target_keys,
            predicate,
        )
        .select("_source_key", "_target_key", match_count.alias("claims"))
        .withColumn(
            "is_ambiguous", F.max("claims").over(Window.partitionBy("_source_key")) > 1
        )
        .withColumn("_target_key", expr("if(is_ambiguous, NULL, _target_key)"))
        .drop("claims")
        .distinct()
    )
    row_struct = struct(*map(quoted, target_df.columns))
    keyed_source = source.select(
        _key(source, predicate).alias("_source_key"), row_struct.alias("_new")
    )
    return lookup(keyed_source, matches, "_source_key").drop("_source_key")


def _join_on_predicate(
    source_keys: DataFrame, target_keys: DataFrame, predicate: str, how: str = "inner"
) -> DataFrame:
    """Join on the predicate. Raise ``ValueError`` if Spark cannot extract any equi-join keys."""
    joined = source_keys.alias("source").join(
        target_keys.alias("target"), expr(predicate), how
    )
    planning = joined.sparkSession._jvm.org.apache.spark.sql.catalyst.planning
    if planning.ExtractEquiJoinKeys.unapply(
        joined._jdf.queryExecution().analyzed()
    ).isEmpty():
        raise ValueError(
            f"the predicate {predicate!r} must equate something of source and target"
        )
    return joined


def _apply_updates(joined: DataFrame, target_df: DataFrame) -> DataFrame:
    names = map(quoted, target_df.columns)
    return joined.selectExpr(
        *[f"if(_new IS NULL, {name}, _new.{name}) AS {name}" for name in names]
    )


def _append_to_side_table(rows: DataFrame, table: Table) -> None:
    """Append rows to a side table, skipping any written by a previous attempt of this merge."""
    if table.exists():
        existing_rows = table.read()
        rows = rows.selectExpr(*map(quoted, existing_rows.columns)).exceptAll(
            existing_rows
        )
    table.append(rows)


def _referenced_columns(df: DataFrame, predicate: str) -> list[str]:
    """Return the columns whose names appear in the predicate. False positives are harmless."""
    referenced = [
        quoted(name) for name in df.columns if name.lower() in predicate.lower()
    ]
    if not referenced:
        raise ValueError(
            f"the predicate {predicate!r} names none of the columns {df.columns}"
        )
    return referenced


def _distinct_join_keys(df: DataFrame, predicate: str) -> DataFrame:
    return df.select(*_referenced_columns(df, predicate)).distinct()


def _key(df: DataFrame, predicate: str) -> Column:
    return struct(*_referenced_columns(df, predicate))


def _read_candidate_rows(
    source: DataFrame, target: Table, same_partition: bool
) -> DataFrame:
    return (
        target.read_partitions(target.partitions_of(source))
        if same_partition
        else target.read()
    )
