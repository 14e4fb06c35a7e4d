"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global token ordering, two sets that meet the threshold share a token in their prefixes
(Rong et al., 2013). Candidates are generated in ascending frequency order and must pass the prefix
filter under the other orderings before their intersection is computed. Shingles unique to one
document sort first in every ordering, so most documents have no candidates.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, pmod, xxhash64

from flightlake.llm.arrays import (
    from_lists,
    mixed,
    list_offsets,
    list_parent_indices,
    concat_ranges,
    segment_sums,
)
from flightlake.llm.documents import wrap_with_key, select_keyed_texts, settled
from flightlake.llm.shingle_sets import GRADE_SHIFT, shingle_sets
from flightlake.operators.graph import connected_components
from flightlake.operators.joins import lookup

# Fixed load that each set adds to a tile on top of its tokens. Bounds the number of sets per tile.
_PER_SET_OVERHEAD = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard similarity join.

    Two sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent``
    percent. ``orders`` (number of orderings) and ``tile_load`` (tokens per tile) affect only cost.
    """

    width: int = 5
    percent: int = 75
    orders: int = 3
    tile_load: int = 2**17

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.width, self.orders, self.tile_load) < 1
        ):
            raise ValueError(f"{self} is out of range")

    def reaches(self, overlap, size, other_size):
        """Check whether sets with the given sizes and overlap meet the similarity threshold."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def near_duplicate_groups(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component, and is null
    only if all ids in it are null. Words are split on ASCII whitespace, with A-Z lowercased. A text
    shorter than the shingle width forms a single shingle. Null or blank text has no shingles and
    matches nothing. Duplicate rows match each other. Other columns are dropped.
    """
    groups = _assign_groups(wrap_with_key(docs.select("doc_id", "text")), config)
    return groups.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the first row of each group from ``near_duplicate_groups``, preserving all columns."""
    keyed_docs = wrap_with_key(docs)
    duplicate_keys = (
        _assign_groups(keyed_docs, config).filter("key != first_key").select("key")
    )
    return keyed_docs.join(settled(duplicate_keys), "key", "left_anti").select("row.*")


def _assign_groups(keyed_docs: DataFrame, config: JaccardJoin) -> DataFrame:
    """Label each document with the ``first_key`` and ``component_id`` of its group.

    Identical sets are collapsed into one ``node`` up front, so duplicates add no comparisons.
    """
    shingled_docs = settled(shingle_sets(select_keyed_texts(keyed_docs), config.width))
    sets = settled(
        shingled_docs.filter(
            f"100 * get(shared, 0).remaining >= {config.percent} * n_shingles"
        )
        .groupBy("set_id", "n_shingles")
        .agg(
            *map(expr, ["min(key) node", "min(doc_id) doc_id", "first(shared) shared"])
        )
    )
    components = sets.join(
        connected_components(_similarity_edges(sets, config)), "node", "left"
    )
    members = settled(
        components.selectExpr(
            "set_id", "node", "doc_id", "coalesce(component, node) AS component"
        )
    )
    canonical_ids = members.groupBy("component").agg(
        F.min("node").alias("first_key"), F.min("doc_id").alias("first_id")
    )
    labels = lookup(members, canonical_ids, "component").select(
        "set_id", "first_key", "first_id"
    )
    return lookup(shingled_docs.drop("shared"), settled(labels), "set_id").selectExpr(
        "key",
        "doc_id",
        "n_shingles",
        "coalesce(first_key, key) AS first_key",
        "coalesce(first_id, doc_id) AS component_id",
    )


def _similarity_edges(sets: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connected components as the similarity graph.

    Each pivot's candidates are partitioned into tiles of bounded load, with the pivot replicated to
    each. Nodes connected to the pivot in different tiles need not be compared with each other, so a
    cluster of near duplicates takes linear time. Only nodes not connected to the pivot are
    replicated to the other tiles.
    """
    candidates = settled(_prefix_candidates(sets, config))
    tiled_candidates, tile_counts = _split_pivot_groups(candidates, "tile", config)
    pivots = tiled_candidates.select(
        "pivot", "tile", col("pivot").alias("node")
    ).distinct()
    tile_components = settled(
        _local_components(
            tiled_candidates.select("pivot", "tile", "node").union(pivots), sets, config
        )
    )
    edges = tile_components.select("node", "root")

    split_group_nodes = lookup(
        tile_components, tile_counts, "pivot", "inner", "node != pivot"
    )
    unmatched_nodes = settled(
        split_group_nodes.filter("root != pivot").select("pivot", "node", "load")
    )
    if not unmatched_nodes.isEmpty():
        bucketed_unmatched, bucket_counts = _split_pivot_groups(
            unmatched_nodes, "party", config, at_least=1
        )
        replicated_tiles = lookup(
            split_group_nodes.drop("parts"), bucket_counts, "pivot", "inner"
        ).selectExpr(
            "pivot", "tile", "explode(sequence(0, parts - 1)) AS party", "node"
        )
        replicated_unmatched = lookup(
            bucketed_unmatched, tile_counts, "pivot"
        ).selectExpr(
            "pivot", "explode(sequence(0, parts - 1)) AS tile", "party", "node"
        )
        edges = edges.union(
            _local_components(
                replicated_tiles.union(replicated_unmatched), sets, config
            ).select("node", "root")
        )
    return edges.toDF("src", "dst")


def _prefix_candidates(sets: DataFrame, config: JaccardJoin) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of every token in its prefix under the first ordering.

    The entire overlap of two matching sets lies at or after their first shared token. The remaining
    shingle count must therefore meet the threshold: for the smaller set against its own size, and
    for the larger against the smallest such set. The pivot is the set with the most frequent
    shingles, which in a cluster of near duplicates is the original.
    """
    size = col("n_shingles")
    remaining = col("remaining")
    sum_grades_expr = (
        f"(sum, part) -> sum + part.weight * shiftright(part.token, {GRADE_SHIFT})"
    )
    prefix_entries = (
        sets.selectExpr(
            "*",
            f"aggregate(shared, 0L, {sum_grades_expr}) / n_shingles AS commonness",
            f"size(shared) + {_PER_SET_OVERHEAD}L AS load",
        )
        .selectExpr("node", "n_shingles", "commonness", "load", "inline(shared)")
        .filter(100 * remaining >= config.percent * size)
    )
    pivots = (
        prefix_entries.filter(config.reaches(remaining, size, size))
        .groupBy("token")
        .agg(
            F.min(size).alias("smallest"),
            expr("max(struct(commonness, node)).node AS pivot"),
        )
    )
    return (
        lookup(prefix_entries, settled(pivots), "token", "inner", "node != pivot")
        .filter(config.reaches(remaining, size, col("smallest")))
        .select("pivot", "node", "load")
        .distinct()
    )


def _split_pivot_groups(
    nodes: DataFrame, bucket_column: str, config: JaccardJoin, at_least: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Hash each pivot's nodes into buckets sized by load.

    Also returns the bucket count (``parts``) for pivots with ``at_least`` or more buckets.
    """
    all_bucket_counts = nodes.groupBy("pivot").agg(
        ceil(F.sum("load") / config.tile_load).alias("parts")
    )
    bucket_counts = settled(all_bucket_counts.filter(col("parts") >= at_least))
    bucket_id = pmod(xxhash64("node"), coalesce("parts", lit(1)))
    return (
        lookup(nodes, bucket_counts, "pivot")
        .withColumn(bucket_column, bucket_id)
        .drop("parts"),
        bucket_counts,
    )


def _local_components(
    group_members: DataFrame, sets: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Label each ``node`` with the ``root`` of its connected component within each group."""
    return (
        group_members.join(sets.select("node", "n_shingles", "shared"), "node")
        .groupBy(*(name for name in group_members.columns if name != "node"))
        .applyInArrow(
            lambda group: _search_components(group, config),
            "pivot long, tile long, node long, root long, load long",
        )
    )


def _search_components(group: pa.Table, config: JaccardJoin) -> pa.Table:
    """Find connected components by traversing from the pivot, then from each unvisited set."""
    nodes = group["node"].to_numpy()
    set_index = _SetIndex(group, config)
    unvisited = np.argsort(nodes != group["pivot"].to_numpy(), kind="stable")
    roots = nodes.copy()
    while len(unvisited):
        stack, unvisited = [unvisited[0]], unvisited[1:]
        while stack and len(unvisited):
            probe = stack.pop()
            matches = set_index.verified(probe, set_index.filtered(probe, unvisited))
            roots[matches] = roots[probe]
            stack.extend(matches)
            unvisited = np.setdiff1d(unvisited, matches, assume_unique=True)
    result_columns = {"root": roots, "load": set_index.lengths + _PER_SET_OVERHEAD}
    return pa.table(
        {name: group[name] for name in ("pivot", "tile", "node")} | result_columns
    )


class _SetIndex:
    """Index over one group's shingle sets for vectorised one-to-many comparisons."""

    def __init__(self, group: pa.Table, config: JaccardJoin):
        shared, self.lengths = from_lists(group["shared"])
        self._join, self._starts = config, list_offsets(self.lengths)
        self._sizes = group["n_shingles"].to_numpy()
        self._weights = shared.field("weight").to_numpy()
        self._shared = segment_sums(self._weights, self.lengths)
        tokens = shared.field("token").to_numpy()
        self._distinct, self._tokens = np.unique(tokens, return_inverse=True)
        ranks = [tokens, *map(partial(mixed, tokens), range(1, config.orders))]
        self._prefixes = [self._prefix(rank) for rank in ranks]

    def filtered(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the size filter and every ordering's prefix filter."""
        max_overlap = np.minimum(self._shared[probe], self._shared[candidates])
        candidates = candidates[
            self._join.reaches(max_overlap, self._sizes[probe], self._sizes[candidates])
        ]
        for tokens, lengths in self._prefixes:
            in_probe = np.zeros(len(self._distinct), bool)
            in_probe[tokens[self._starts[probe] :][: lengths[probe]]] = True
            hits = in_probe[
                tokens[concat_ranges(self._starts[candidates], lengths[candidates])]
            ]
            candidates = candidates[segment_sums(hits, lengths[candidates]) > 0]
        return candidates

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact overlap with the probe meets the threshold."""
        probe_slice = slice(*self._starts[probe : probe + 2])
        probe_weights = np.zeros_like(self._distinct)
        probe_weights[self._tokens[probe_slice]] = self._weights[probe_slice]
        positions = concat_ranges(self._starts[candidates], self.lengths[candidates])
        overlap_weights = np.minimum(
            probe_weights[self._tokens[positions]], self._weights[positions]
        )
        overlap = segment_sums(overlap_weights, self.lengths[candidates])
        return candidates[
            self._join.reaches(overlap, self._sizes[probe], self._sizes[candidates])
        ]

    def _prefix(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's tokens sorted by rank, along with its prefix length."""
        set_indices = list_parent_indices(self.lengths)
        order = np.lexsort((rank, set_indices))
        cumulative_weights = list_offsets(self._weights[order])
        remaining = (
            cumulative_weights[self._starts[1:]][set_indices] - cumulative_weights[:-1]
        )
        in_prefix = 100 * remaining >= self._join.percent * self._sizes[set_indices]
        return self._tokens[order], segment_sums(in_prefix, self.lengths)
