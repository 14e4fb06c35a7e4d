"""Cluster matching lines that share buckets into connected components. Runs entirely in the JVM.

Buckets with the same pivot (the line with the minimum hash) form a candidate group, identified by
the ``circle`` column. Any two lines in a group are a candidate pair, but pairs that are already
connected can be skipped, so a cluster of near-duplicates costs about one comparison per line. A
line is compared with a whole cluster only if it matches none of its members.

Lines are assigned numeric IDs first. A broadcast with a non-numeric join key allocates a full
memory page (16 MB or more) regardless of row count, and every pass needs several broadcasts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from flightlake.llm.documents import shuffle_cleanup, settled
from flightlake.operators.graph import connected_components
from flightlake.operators.joins import broadcast_join, fits_broadcast, salted_join

# Broadcasts stay in memory long after their join, so all broadcasts here share one size budget.
_BROADCAST_SHARE = 1 / 64
# The number of candidates compared with each unmatched line grows by this factor on every pass.
_RANGE_GROWTH_FACTOR = 16
# A group's pairs are partitioned into tiles of about _TILE_LINES lines per side. Beyond _MAX_TILES
# tiles per side, the tiles grow instead, which caps how many times a text is replicated.
_TILE_LINES = 64
_MAX_TILES = 24
_TASKS_PER_CORE = 4


def connected_lines(
    entries: DataFrame,
    features: DataFrame,
    match_condition: str,
    rare_match_condition: str,
) -> DataFrame:
    """Return each line that shares a bucket, as ``node``, with its ``component`` ID.

    ``entries`` has one row per ``line`` and ``bucket``. ``match_condition`` is a symmetric SQL
    predicate over the ``features`` columns of two lines, the second prefixed with ``other_``.
    ``rare_match_condition`` is an equivalent predicate optimised for when most pairs do not match.

    Each line is first compared with a hub, the line in a candidate group with the most bucket
    collisions. Lines still outside the hub's component are then compared with progressively more
    of the group, until they are connected or have been compared with every member.
    """
    features = settled(_with_hubs(features, settled(_assign_line_ids(entries))))
    components = settled(_assign_hub_components(features, match_condition))
    # Every edge so far points to a hub, so only edges between hubs can form transitive chains.
    hub_edges = components.filter("is_hub").selectExpr(
        "line AS src", "component AS dst"
    )
    components = settled(*_merge_components(hub_edges, components))
    members = _explode_members(components, "component")
    start = 0
    stop = _RANGE_GROWTH_FACTOR
    while (unresolved := _unresolved_members(members, start)) is not None:
        edges = _unmatched_line_links(
            unresolved, features.drop("node", "met"), rare_match_condition, start, stop
        )
        components, members = _merge_components(
            edges, components, unresolved.select(*members.columns)
        )
        start, stop = stop, stop * _RANGE_GROWTH_FACTOR
    return settled(components.select("node", "component"))


def _assign_line_ids(entries: DataFrame) -> DataFrame:
    """Give each ``node`` an ID (``line``), groups (``circles``) and a collision count (``met``)."""
    buckets = entries.groupBy("bucket").agg(
        F.min(xxhash64("line")).alias("circle"), count("*").alias("met")
    )
    return (
        salted_join(entries, buckets.filter("met > 1"), "bucket", "inner")
        .groupBy(col("line").alias("node"))
        .agg(collect_set("circle").alias("circles"), F.sum("met").alias("met"))
        .withColumn("line", monotonically_increasing_id())
    )


def _explode_members(lines: DataFrame, extra_col: str) -> DataFrame:
    """Explode to one row per ``line`` and ``circle``, keeping ``met`` and ``extra_col``."""
    return lines.select("line", "met", extra_col, explode("circles").alias("circle"))


def _with_hubs(features: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to their features, adding ``is_hub`` and the hub to compare with (``tried``).

    A line that is the hub of all its candidate groups is paired with itself.
    """
    members = _explode_members(lines, "node")
    hubs = members.groupBy("circle").agg(F.max(struct("met", "line")).alias("hub"))
    hub_assignments = (
        salted_join(members, hubs, "circle", "inner")
        .groupBy("node")
        .agg(
            *(first(name).alias(name) for name in ("line", "met")),
            collect_list("circle").alias("circles"),
            expr("max(line = hub.line) AS is_hub"),
            expr("max_by(hub.line, struct(line != hub.line, hub)) AS tried"),
        )
    )
    return features.withColumnRenamed("line", "node").join(
        hub_assignments.hint("merge"), "node"
    )


def _assign_hub_components(features: DataFrame, match_condition: str) -> DataFrame:
    """Use a line's hub as its ``component`` if the two match. Text is never broadcast."""
    hubs = _with_other_prefix(features.filter("is_hub")).withColumnRenamed(
        "other_line", "tried"
    )
    component = f"if(line != tried AND ({match_condition}), tried, line) AS component"
    pairs = salted_join(features, hubs, "tried", "inner")
    return pairs.selectExpr("node", "line", "met", "circles", "is_hub", component)


def _unresolved_members(members: DataFrame, size_threshold: int) -> DataFrame | None:
    """Return the members of unresolved groups larger than ``size_threshold``, or None if empty.

    A group is unresolved if it has lines (``n_strays``) outside its hub's component (``main``).
    """
    unresolved_groups = settled(
        members.groupBy("circle", "component")
        .agg(count("*").alias("lines"), F.max(struct("met", "line")).alias("hub"))
        .groupBy("circle")
        .agg(
            F.sum("lines").alias("size"),
            max_by("component", "hub").alias("main"),
            expr("sum(lines) - max_by(lines, hub) AS n_strays"),
        )
        .filter(f"n_strays > 0 AND size > {size_threshold}")
    )
    if unresolved_groups.isEmpty():
        return None
    join_fn = (
        broadcast_join
        if fits_broadcast(unresolved_groups, _BROADCAST_SHARE)
        else salted_join
    )
    return settled(join_fn(members, unresolved_groups, "circle", "inner"))


def _unmatched_line_links(
    unresolved: DataFrame,
    features: DataFrame,
    match_condition: str,
    start: int,
    stop: int,
) -> DataFrame:
    """Compare unmatched lines with a batch of candidates and return edges between components.

    Each line is hashed to a slot (``turn``) below its group's size, and the batch covers slots in
    ``[start, stop)``. A pair is compared only in the first group that both lines share.
    """
    members = unresolved.withColumn(
        "turn", pmod(xxhash64("circle", "line"), col("size"))
    )
    is_unmatched = expr("component != main")
    in_batch = col("turn").between(start, stop - 1)
    members = settled(
        members.filter(is_unmatched | in_batch).join(features.hint("merge"), "line")
    )
    batch_size = least("size", lit(stop)) - start
    axis_sizes = {"down": col("n_strays"), "across": batch_size}
    unmatched = _replicate_to_tiles(
        members.filter(is_unmatched), axis_sizes, "down", "across"
    )
    candidates = _with_other_prefix(
        _replicate_to_tiles(members.filter(in_batch), axis_sizes, "across", "down")
    )
    needs_comparison = """component != other_component
        AND (other_component = main OR other_turn < turn OR other_turn = turn AND other_line < line)
        AND NOT (tried <=> other_line OR other_tried <=> line)
        AND circle = array_min(array_intersect(circles, other_circles))"""
    same_tile = " AND ".join(
        f"{name} = other_{name}" for name in ("circle", *axis_sizes)
    )
    pairs = unmatched.join(
        candidates.hint("merge"),
        expr(f"{same_tile} AND {needs_comparison} AND ({match_condition})"),
    )
    return pairs.selectExpr("component AS src", "other_component AS dst")


def _replicate_to_tiles(
    df: DataFrame, axis_sizes: dict[str, Column], hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash-partition rows into tiles on ``hash_axis`` and replicate them along ``replica_axis``."""
    tile_counts = {
        axis: least(ceil(size / _TILE_LINES), lit(_MAX_TILES))
        for axis, size in axis_sizes.items()
    }
    df = df.withColumn(hash_axis, pmod(F.hash("line"), tile_counts[hash_axis]))
    df = df.withColumn(
        replica_axis, explode(sequence(lit(0), tile_counts[replica_axis] - 1))
    )
    # AQE would coalesce these partitions by byte size, which does not reflect their compute cost.
    n_partitions = _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_partitions, "circle", *axis_sizes)


def _merge_components(edges: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    """Relabel ``component`` in each DataFrame so components connected by ``edges`` share an ID."""
    with shuffle_cleanup(edges.sparkSession):
        mapping = connected_components(edges, _BROADCAST_SHARE).toDF(
            "component", "onward"
        )
        can_broadcast = fits_broadcast(mapping, _BROADCAST_SHARE)
    mapping, join_fn = (
        (mapping, broadcast_join) if can_broadcast else (settled(mapping), salted_join)
    )
    joined_dfs = (join_fn(df, mapping, "component") for df in dfs)
    component = coalesce("onward", "component")
    return [df.withColumn("component", component).drop("onward") for df in joined_dfs]


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
