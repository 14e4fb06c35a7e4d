"""Sequence packing with best-fit decreasing, using lower bounds to certify optimality.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. A
partition is finished if its sequence count meets the lower bound from a dual-feasible function.
The other partitions keep their full sequences, then reshuffle and repack the rest.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from flightlake.llm.arrays import list_offsets
from flightlake.llm.documents import settled, unwrap_rows

_PLACEMENT_SCHEMA = (
    "key long, piece int, length long, sequence_id long, offset long, certified boolean"
)
_LONGEST_FIRST_ORDER = [
    ("length", "descending"),
    ("key", "ascending"),
    ("piece", "ascending"),
]
_DUAL_FEASIBLE_PARAMS = range(1, 21)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 4096,
    max_reshuffles: int = 2,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, keeping all its columns.

    ``key`` and ``piece`` must identify a piece, and ``length`` must be from 1 to ``capacity``, as
    in the output of ``tokenize_into_pieces``. ``certified`` indicates whether the last partition to
    pack the piece met its lower bound. Reshuffling never increases the sequence count. Ties in
    length are broken by key, so the result is independent of the input partitioning. Empty input
    produces no rows.
    """
    input_rows = settled(
        pieces.select("key", "piece", "length", struct("*").alias("row"))
    )
    pending = input_rows.select(
        "key", "piece", "length", xxhash64("key", "piece").alias("before")
    )
    placements, n_pending = [], input_rows.count()
    for round_index in range(max_reshuffles + 1):
        packer = _Packer(
            capacity,
            round_index,
            max_reshuffles + 1,
            max(1, -(-n_pending // pieces_per_partition)),
        )
        packed = settled(packer.pack(pending))
        placements.append(packed.filter("NOT exchanged").drop("length", "exchanged"))
        to_repack = packed.filter("exchanged")
        pending = to_repack.select(
            "key", "piece", "length", col("sequence_id").alias("before")
        )
        if packer.is_last or not (n_pending := pending.count()):
            break
    joined = input_rows.join(reduce(DataFrame.union, placements), ["key", "piece"])
    return unwrap_rows(
        joined, **{c: col(c) for c in ("sequence_id", "offset", "certified")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and ``pieces`` metadata."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length, in order, to the fullest bin that fits it, and return the bin IDs."""
    open_bins: list[tuple[int, int]] = []
    bin_ids = []
    for length in lengths.tolist():
        best_index = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, len(open_bins))
        )
        insort(open_bins, (free_space - length, bin_id))
        bin_ids.append(bin_id)
    return np.array(bin_ids, np.int64)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the bin count using dual-feasible functions.

    A dual-feasible function (Fekete and Schepers, 2001) maps lengths so that any items that fitted
    in one bin still do. Each function here drops lengths below a threshold, rounds lengths above
    ``capacity - threshold`` up to a full bin, and either keeps the rest or rounds them down with a
    step function.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(sizes[2 * sizes <= capacity], [0, capacity / 2])
    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, "right")
    n_large_items = len(lengths) - list_offsets(counts)[high]

    def compute_bound(weights: np.ndarray, bin_capacity: int) -> int:
        prefix_sums = list_offsets(weights * counts)
        return int(
            (
                n_large_items - (prefix_sums[low] - prefix_sums[high]) // bin_capacity
            ).max()
        )

    def apply_step_function(k: int) -> np.ndarray:
        steps, remainder = np.divmod((k + 1) * sizes, capacity)
        return np.where(remainder == 0, k * sizes, steps * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(
            compute_bound(apply_step_function(k), k * capacity)
            for k in _DUAL_FEASIBLE_PARAMS
        ),
    )


@dataclass(frozen=True)
class _Packer:
    """Runs one packing round, co-locating pieces from the same previous sequence (``before``)."""

    capacity: int
    turn: int
    turns: int
    partitions: int

    @property
    def is_last(self) -> bool:
        """Whether this is the final round. With a single partition, reshuffling cannot help."""
        return self.turn + 1 == self.turns or self.partitions == 1

    def pack(self, pieces: DataFrame) -> DataFrame:
        partition_id = pmod(xxhash64("before", lit(self.turn)), self.partitions)
        grouped = pieces.withColumn("partition", partition_id).groupBy("partition")
        return grouped.applyInArrow(
            lambda table: self._packed(table), f"{_PLACEMENT_SCHEMA}, exchanged boolean"
        )

    def _packed(self, pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(_LONGEST_FIRST_ORDER)
        lengths = pieces["length"].to_numpy()
        if not np.all((lengths > 0) & (lengths <= self.capacity)):
            raise ValueError(f"every length must be from 1 to {self.capacity}")
        bin_ids = best_fit(lengths, self.capacity)
        if self.turn:
            bin_ids = min(
                bin_ids, np.unique(pieces["before"], return_inverse=True)[1], key=np.max
            )
        loads = np.bincount(bin_ids, lengths).astype(np.int64)
        certified = len(loads) == bin_count_lower_bound(lengths, self.capacity)

        bin_order = np.argsort(bin_ids, kind="stable")
        starts = np.empty_like(bin_ids)
        starts[bin_order] = list_offsets(lengths[bin_order])[:-1]
        partition_id = pieces["partition"][0].as_py()
        placement_cols = {
            "sequence_id": (bin_ids * self.partitions + partition_id) * self.turns
            + self.turn,
            "offset": starts - list_offsets(loads)[bin_ids],
            "certified": np.full(len(bin_ids), certified),
            "exchanged": (loads[bin_ids] < self.capacity)
            & (not certified and not self.is_last),
        }
        return pa.table(
            {name: pieces[name] for name in ("key", "piece", "length")} | placement_cols
        )
