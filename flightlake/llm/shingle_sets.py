"""Build a compact representation of each document's word shingle set for similarity joins.

Most shingles occur in one document and only contribute to its set size. The rest come from shared
passages; shingles that occur in the same documents are collapsed into one weighted token. Both
cases are identified from exact corpus-wide counts, computed in three steps:

1. Each chunk of documents emits one posting per distinct shingle, bucketed by hash. This
   pre-aggregation keeps even very common shingles from becoming hot keys. A posting identifies the
   shingle's holder: the document, or group of documents, that contains it within the chunk.
2. Each bucket counts its shingles and emits a token for those that occur in multiple documents.
3. Each chunk maps the tokens from their holders back to individual documents.

Postings are packed into eight bytes each for the shuffle. Texts are read once and are not shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from flightlake.llm.arrays import (
    chunk_batches,
    from_binary,
    from_lists,
    mixed,
    list_offsets,
    list_parent_indices,
    find_runs,
    concat_ranges,
    segment_sums,
    to_binary,
    to_lists,
)
from flightlake.llm.words import shingle_hashes, split_words

# A token's top bits store its log-scaled document frequency, so that rare tokens sort first.
GRADE_SHIFT = 56

# The holder id replaces the low bits of a hash. All holder ids in a chunk fit in this many bits.
_HOLDER_BITS = 20
_HOLDER_MASK = np.uint64(2**_HOLDER_BITS - 1)
# Bytes of input text per bucket, which is about a million shingles.
_BUCKET_BYTES = 6 * 2**20
_MIN_BUCKETS = 64

# A chunk's document metadata is attached to just one of its output rows.
_DOC_METADATA_FIELD = "roster array<struct<key long, doc_id long, set_id binary, n_shingles long, holds array<long>>>"
_POSTINGS_SCHEMA = (
    f"bucket long, chunk long, postings binary, counts binary, {_DOC_METADATA_FIELD}"
)
_SHARED_TOKENS_SCHEMA = (
    f"chunk long, holders binary, tokens binary, {_DOC_METADATA_FIELD}"
)
_SETS_SCHEMA = (
    "key long, doc_id long, set_id binary, n_shingles long, "
    "shared array<struct<token long, weight long, remaining long>>"
)


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute ``n_shingles``, a 128-bit ``set_id`` and ``shared`` per ``select_keyed_texts`` row.

    ``shared`` lists the tokens in ascending order, each with its ``weight`` in shingles and the
    inclusive suffix sum of the weights, ``remaining``. The intersection size of two sets is the
    total weight of their common tokens.
    """
    (total_bytes,) = texts.select(zeroifnull(F.sum(octet_length("text")))).first()
    emit_postings = partial(
        _emit_postings, width, max(_MIN_BUCKETS, total_bytes // _BUCKET_BYTES)
    )
    # Sort so that a retried task produces the same chunks.
    postings = texts.sortWithinPartitions("key").mapInArrow(
        emit_postings, _POSTINGS_SCHEMA
    )
    shared_tokens = postings.groupBy("bucket").applyInArrow(
        _find_shared_tokens, _SHARED_TOKENS_SCHEMA
    )
    return shared_tokens.groupBy("chunk").applyInArrow(_assemble_sets, _SETS_SCHEMA)


def _emit_postings(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        hashes, lengths = shingle_hashes(
            split_words(pc.ascii_lower(chunk["text"])), width
        )
        shingles, codes = np.unique(hashes, return_inverse=True)
        occurrences = np.sort(codes << _HOLDER_BITS | list_parent_indices(lengths))
        occurrences = occurrences[find_runs(occurrences)[0]]
        rows = occurrences & int(_HOLDER_MASK)
        counts = find_runs(occurrences >> _HOLDER_BITS)[1]
        holders, doc_holders = _assign_holders(rows, counts, len(chunk))
        metadata = _build_doc_metadata(
            chunk, np.repeat(shingles, counts), rows, doc_holders
        )

        bucket_ids = (shingles % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        starts, sizes = find_runs(bucket_ids[order])
        chunk_id = chunk["key"][0].as_py()
        sizes = np.append(sizes, 0)
        yield pa.record_batch(
            {
                "bucket": np.append(
                    bucket_ids[order[starts]], int(mixed(np.r_[chunk_id])[0]) % buckets
                ),
                "chunk": np.full(len(sizes), chunk_id),
                "postings": to_binary(
                    (shingles & ~_HOLDER_MASK | holders)[order], sizes
                ),
                "counts": to_binary(counts.astype(np.uint16)[order], sizes),
                "roster": to_lists(
                    metadata, np.append(np.zeros_like(starts), len(metadata))
                ),
            }
        )


def _assign_holders(
    rows: np.ndarray, counts: np.ndarray, n_docs: int
) -> tuple[np.ndarray, pa.Array]:
    """Return a holder id for each list in ``rows``, and the holders each document belongs to."""
    starts = list_offsets(counts)[:-1]
    shared = np.flatnonzero(counts > 1)
    signatures = segment_sums(
        mixed(rows[concat_ranges(starts[shared], counts[shared])]), counts[shared]
    )
    _, first_indices, group_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    holders = rows[starts]
    holders[shared] = n_docs + group_ids

    sizes = counts[shared[first_indices]]
    members = np.append(
        np.arange(n_docs), rows[concat_ranges(starts[shared[first_indices]], sizes)]
    )
    member_holders = np.append(np.arange(n_docs), n_docs + list_parent_indices(sizes))
    return holders.astype(np.uint64), to_lists(
        member_holders[np.argsort(members)], np.bincount(members)
    )


def _build_doc_metadata(
    chunk: pa.RecordBatch, shingles: np.ndarray, rows: np.ndarray, doc_holders: pa.Array
) -> pa.Array:
    hash_sums = np.zeros((2, len(chunk)), np.uint64)
    np.add.at(hash_sums[0], rows, shingles)
    np.add.at(hash_sums[1], rows, mixed(shingles))
    set_ids = to_binary(hash_sums.T.ravel(), np.full(len(chunk), 2))
    return pa.StructArray.from_arrays(
        [
            chunk["key"],
            chunk["doc_id"],
            set_ids,
            np.bincount(rows, minlength=len(chunk)),
            doc_holders,
        ],
        ["key", "doc_id", "set_id", "n_shingles", "holds"],
    )


def _find_shared_tokens(posted: pa.Table) -> pa.Table:
    postings, lengths = from_binary(posted["postings"], np.uint64)
    order = np.argsort(postings)
    _, run_lengths = find_runs(postings[order] >> _HOLDER_BITS)
    doc_freqs = segment_sums(
        from_binary(posted["counts"], np.uint16)[0][order], run_lengths
    )
    is_shared = doc_freqs > 1
    indices = order[np.repeat(is_shared, run_lengths)]
    run_lengths = run_lengths[is_shared]

    # Shingles with the same holders get the same token, regardless of which bucket counts them.
    source_rows = list_parent_indices(lengths)[indices]
    holders = postings[indices] & _HOLDER_MASK
    signatures = segment_sums(
        mixed(mixed(posted["chunk"].to_numpy())[source_rows] + holders), run_lengths
    )
    log_freqs = (2 * np.log2(doc_freqs[is_shared])).astype(np.uint64)
    tokens = np.repeat(
        log_freqs << GRADE_SHIFT | signatures >> (64 - GRADE_SHIFT), run_lengths
    )
    input_order = np.argsort(indices)
    sizes = np.bincount(source_rows, minlength=len(posted))
    columns = {
        "chunk": posted["chunk"],
        "holders": to_binary(holders[input_order].astype(np.uint32), sizes),
        "tokens": to_binary(tokens[input_order], sizes),
        "roster": posted["roster"],
    }
    return pa.table(columns).filter(sizes + from_lists(posted["roster"])[1] > 0)


def _assemble_sets(answered: pa.Table) -> pa.Table:
    metadata = pa.Table.from_struct_array(from_lists(answered["roster"])[0])
    tokens, _ = from_binary(answered["tokens"], np.int64)
    holders, _ = from_binary(answered["holders"], np.uint32)
    holders, tokens, weights = _weigh(holders, tokens, np.ones_like(tokens))

    doc_holders, n_holders = from_lists(metadata["holds"])
    starts, stops = (
        np.searchsorted(holders, doc_holders, side) for side in ("left", "right")
    )
    indices = concat_ranges(starts, stops - starts)
    rows = np.repeat(list_parent_indices(n_holders), stops - starts)
    rows, tokens, weights = _weigh(rows, tokens[indices], weights[indices])

    lengths = np.bincount(rows, minlength=len(metadata))
    prefix_sums = list_offsets(weights)
    remaining = prefix_sums[list_offsets(lengths)[1:]][rows] - prefix_sums[:-1]
    shared = pa.StructArray.from_arrays(
        [tokens, weights, remaining], ["token", "weight", "remaining"]
    )
    return metadata.drop_columns("holds").append_column(
        "shared", to_lists(shared, lengths)
    )


def _weigh(holders: np.ndarray, tokens: np.ndarray, weights: np.ndarray) -> tuple:
    """Sum the weights per (holder, token) pair, sorted by holder and then token."""
    order = np.lexsort((tokens, holders))
    starts, run_lengths = find_runs(holders[order], tokens[order])
    return (
        holders[order[starts]],
        tokens[order[starts]],
        segment_sums(weights[order], run_lengths),
    )
