"""Graph algorithms on edge lists with ``src`` and ``dst`` columns."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from flightlake.operators.joins import broadcast_join, fits_broadcast, salted_join
from flightlake.sources.storage import materialize

# Edge lists within this fraction of the broadcast limit (at most 4 MB by default) are too small
# to be worth distributing.
_SINGLE_TASK_FRACTION = 1 / 64
_MERGES_PER_JOB = 5


def connected_components(edges: DataFrame, broadcast_share: float = 1) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node.

    Each component is labelled with one of its node IDs. Each iteration contracts the graph by
    merging every node into a neighbour, so the iteration count is logarithmic in component size
    regardless of diameter, and each iteration is cheaper than the last.

    Each broadcast uses at most ``broadcast_share`` of the broadcast limit. The final small graph
    uses no broadcasts, since every job and broadcast costs megabytes of memory even for a few rows.
    """
    contractions, join = [], salted_join
    remaining_edges = _symmetric_edges(edges)
    while not (
        fits_broadcast(remaining_edges, _SINGLE_TASK_FRACTION)
        or remaining_edges.isEmpty()
    ):
        # Node tables never have more rows than the edge list, which only shrinks.
        if join is salted_join and fits_broadcast(remaining_edges, broadcast_share):
            join = broadcast_join
        node_mapping = materialize(
            _merge_into_neighbours(remaining_edges, join, seed=len(contractions))
        )
        contractions.append((node_mapping, join))
        for endpoint in ("src", "dst"):
            remaining_edges = join(
                remaining_edges,
                node_mapping.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
            )
        remaining_edges = _symmetric_edges(
            remaining_edges.selectExpr("new_src AS src", "new_dst AS dst")
        )

    labels = _small_graph_components(remaining_edges)
    for node_mapping, join in reversed(contractions):
        # A component absent from later contractions already has its final label.
        joined = join(node_mapping, labels.toDF("component", "onward"), "component")
        labels = joined.selectExpr("node", "coalesce(onward, component) AS component")
    return labels


def _symmetric_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated edges in both directions, excluding self-loops."""
    both_directions = "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    return materialize(
        edges.filter("src != dst").selectExpr(both_directions).distinct()
    )


def _merge_into_neighbours(edges: DataFrame, join: Callable, seed: int) -> DataFrame:
    """Map each node to a nearby representative so that many nodes share the same one.

    Each node picks the neighbour with the lowest seeded hash. It then maps to that neighbour or to
    the neighbour's own pick, whichever hashes lower, so nodes that pick each other are merged.
    """
    min_neighbours = edges.groupBy(col("src").alias("node")).agg(
        expr(f"min_by(dst, xxhash64({seed}, dst)) AS choice")
    )
    representative = (
        f"if(xxhash64({seed}, choice) < xxhash64({seed}, beyond), choice, beyond)"
    )
    two_hop_paths = join(
        min_neighbours, min_neighbours.toDF("choice", "beyond"), "choice"
    )
    return two_hop_paths.selectExpr("node", f"{representative} AS component")


def _small_graph_components(edges: DataFrame) -> DataFrame:
    """Find the components of a small graph without joins or shuffles, usually in one job.

    Relabels both endpoints of each edge with the lowest-hash node in their neighbourhood until
    only self-loops remain.
    """
    labelled_edges = edges.selectExpr("src AS node", "src", "dst")
    endpoints = ("src", "dst")
    for start_seed in count(step=_MERGES_PER_JOB):
        labelled_edges = labelled_edges.coalesce(1)
        for seed in range(start_seed, start_seed + _MERGES_PER_JOB):
            candidates = ", ".join(
                f"struct(xxhash64({seed}, {endpoint}), {endpoint} AS node)"
                for endpoint in endpoints
            )
            relabel_exprs = (
                f"(min(lesser) OVER (PARTITION BY {endpoint})).node AS {endpoint}"
                for endpoint in endpoints
            )
            labelled_edges = labelled_edges.selectExpr(
                "*", f"least({candidates}) AS lesser"
            ).selectExpr("node", *relabel_exprs)
        labelled_edges = materialize(labelled_edges.distinct())
        if labelled_edges.filter("src != dst").isEmpty():
            return labelled_edges.selectExpr("node", "src AS component")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``weight_in``, ``weight_out`` and ``score``.

    Scores sum to 1. Each node distributes its score in proportion to the ``weight`` of its outgoing
    edges. Score lost to damping or dangling nodes is summed and redistributed evenly to all nodes.
    Edges are not shuffled if the scores are small enough to broadcast.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    nodes = materialize(
        edges.selectExpr("dst AS node", "weight AS weight_in", "0 AS weight_out")
        .union(edges.selectExpr("src", "0", "weight"))
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )
    join = broadcast_join if fits_broadcast(nodes) else salted_join
    outgoing = join(edges, nodes.selectExpr("node AS src", "weight_out"), "src")
    transitions = materialize(
        outgoing.selectExpr("src", "dst", f"{damping}D * weight / weight_out AS share")
        # Zero-weight self-loops keep nodes with no incoming edges in the aggregation.
        .union(nodes.selectExpr("node", "node", "0D"))
    )

    n_nodes = max(nodes.count(), 1)
    scores = nodes.select(col("node").alias("src"), lit(1 / n_nodes).alias("score"))
    for _ in range(iterations):
        contributions = materialize(
            join(transitions, scores, "src")
            .groupBy(col("dst").alias("src"))
            .agg(expr("sum(score * share) AS score"))
        )
        (total,) = contributions.agg(zeroifnull(F.sum("score"))).first()
        scores = contributions.withColumn("score", col("score") + (1 - total) / n_nodes)
    return nodes.join(scores.toDF("node", "score"), "node")
