"""Exact deduplication by merging sorted runs of digests along binomial trees.

A single tree would send all digests to one task, so each digest range has its own tree, rooted at
a different node. In each round, ``fan_in`` nodes whose ids differ in one digit partition their runs
by that digit of the range, exchange the partitions, and merge what they receive. Run sizes stay
stable across rounds, and every merge collapses duplicates into one entry, so even a text that
makes up a third of the corpus causes no skew.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    inline,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flightlake.llm.documents import wrap_with_key, select_keyed_texts, settled
from flightlake.operators.joins import lookup

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_NODES_PER_CORE = 2


class Entry(NamedTuple):
    """A distinct text in a sorted run, with its first row and row count so far."""

    digest: bytes
    witness: bytes
    key: int
    doc_id: int | None
    copies: int


_ENTRY_TYPE = pa.struct(zip(Entry._fields, [pa.binary()] * 2 + [pa.int64()] * 3))
_RUNS_SCHEMA = pa.schema({"node": pa.int64(), "run": pa.list_(_ENTRY_TYPE)})


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 hash of the text. This is the default digest."""
    return unhex(sha2(text, 256))


def length_and_checksum(text: Column) -> Column:
    """Return the default collision check: the length and an independent hash, in 12 bytes."""
    hex_parts = lpad(F.hex(octet_length(text)), 8, "0"), lpad(
        F.hex(xxhash64(text)), 16, "0"
    )
    return unhex(concat(*hex_parts))


def whole_text(text: Column) -> Column:
    """Use the full text as an exact collision check, at the cost of shuffling it every round."""
    return text.cast("binary")


@dataclass(frozen=True)
class TreeMerge:
    """Configuration for the tree merge.

    Runs are sorted by ``digest``. To guard against hash collisions, equal digests count as
    duplicates only if ``witness`` also matches. Each node merges the runs of ``fan_in`` nodes at a
    time and holds about ``run_rows`` entries.
    """

    fan_in: int = 8
    run_rows: int = 200_000
    digest: Callable[[Column], Column] = sha256
    witness: Callable[[Column], Column] = length_and_checksum

    def __post_init__(self):
        if self.fan_in < 2 or self.run_rows < 1:
            raise ValueError("a merge needs at least two runs of at least one row")


def exact_duplicate_groups(
    docs: DataFrame, config: TreeMerge = TreeMerge()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space. Null text is
    treated as empty. Exactly one row per group is kept, even if rows are repeated: the one with the
    smallest ``doc_id``, with nulls last. Other columns are dropped.
    """
    return _assign_groups(wrap_with_key(docs.select("doc_id", "text")), config).drop(
        "key"
    )


def drop_exact_duplicates(
    docs: DataFrame, config: TreeMerge = TreeMerge()
) -> DataFrame:
    """Return the rows kept by ``exact_duplicate_groups``, preserving all columns."""
    keyed_docs = wrap_with_key(docs)
    duplicate_keys = _assign_groups(keyed_docs, config).where("NOT kept").select("key")
    return keyed_docs.join(duplicate_keys, "key", "left_anti").select("row.*")


def merge_runs(runs: Iterable[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs, keeping the entry with the smallest key per text and summing counts."""
    for _, group in groupby(
        heapq.merge(*runs), lambda entry: (entry.digest, entry.witness)
    ):
        first = next(group)
        extra_copies = sum(entry.copies for entry in group)
        yield (
            first._replace(copies=first.copies + extra_copies)
            if extra_copies
            else first
        )


def _assign_groups(keyed_docs: DataFrame, config: TreeMerge) -> DataFrame:
    texts = select_keyed_texts(keyed_docs).withColumn(
        "text", regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    fingerprint_columns = config.digest(col("text")), config.witness(col("text"))
    entries = settled(
        texts.select(*fingerprint_columns, "key", "doc_id", expr("1L")).toDF(
            *Entry._fields
        )
    )
    fingerprint = concat("digest", "witness").alias("mark")
    duplicate_groups = (
        _tree_merge_entries(entries, config)
        .where("copies > 1")
        .select(fingerprint, "key", "doc_id", "copies")
    )
    canonical_rows = settled(
        duplicate_groups.toDF("mark", "first_key", "first_id", "group_size")
    )
    return lookup(
        entries.select("key", "doc_id", "digest", fingerprint), canonical_rows, "mark"
    ).selectExpr(
        "key",
        "doc_id",
        "coalesce(first_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "key = coalesce(first_key, key) AS kept",
        "digest",
    )


def _tree_merge_entries(entries: DataFrame, config: TreeMerge) -> DataFrame:
    """Reduce to one entry per text, with one merge round per base-``fan_in`` node id digit."""
    num_partitions = entries.rdd.getNumPartitions()
    num_tasks = _NODES_PER_CORE * entries.sparkSession.sparkContext.defaultParallelism
    min_nodes = max(num_tasks, num_partitions, entries.count() / config.run_rows)
    num_nodes = config.fan_in
    while num_nodes < min_nodes:
        num_nodes *= config.fan_in
    stride = num_nodes // config.fan_in
    schema = from_arrow_schema(_RUNS_SCHEMA)
    runs = entries.mapInArrow(
        partial(_MergeRound(num_nodes, config.fan_in, stride).sort, num_partitions),
        schema,
    )
    while stride:
        stride //= config.fan_in
        merge_round = _MergeRound(num_nodes, config.fan_in, max(stride, 1))
        runs = runs.groupBy("node").applyInArrow(merge_round.merger(), schema)
    return runs.select(inline("run"))


@dataclass(frozen=True)
class _MergeRound:
    """One shuffle round among nodes whose ids differ by multiples of ``stride``."""

    nodes: int
    fan_in: int
    stride: int

    def sort(
        self, num_partitions: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sort each batch into a run, spreading a large partition's runs across several nodes."""
        for batch_index, batch in enumerate(batches):
            node = (
                TaskContext.get().partitionId() + batch_index * num_partitions
            ) % self.nodes
            yield from self._send(
                node, merge_runs([sorted(_iter_entries(batch.columns))])
            ).to_batches()

    def merger(self) -> Callable[[pa.Table], pa.Table]:
        """Return a function that merges a node's runs and routes the result to the next nodes."""

        def merge(received: pa.Table) -> pa.Table:
            runs = [_iter_entries(run.values.flatten()) for run in received["run"]]
            return self._send(received["node"][0].as_py(), merge_runs(runs))

        return merge

    def _send(self, node: int, run: Iterable[Entry]) -> pa.Table:
        def get_target_node(entry: Entry) -> int:
            root = int.from_bytes(entry.digest[:8].ljust(8, b"\0")) * self.nodes >> 64
            digit_offset = (
                root // self.stride % self.fan_in - node // self.stride % self.fan_in
            )
            return node + digit_offset * self.stride

        runs_by_node = {
            target: list(entries) for target, entries in groupby(run, get_target_node)
        }
        return pa.table(
            [list(runs_by_node), list(runs_by_node.values())], schema=_RUNS_SCHEMA
        )


def _iter_entries(columns: list[pa.Array]) -> Iterator[Entry]:
    return map(Entry, *(column.to_pylist() for column in columns))
