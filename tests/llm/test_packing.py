"""Test document chunking against the reference tokenizer and bin packing against the optimum."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightlake.llm import queries
from flightlake.llm.packing import (
    assemble_sequences,
    best_fit,
    bin_count_lower_bound,
    pack_pieces,
)
from flightlake.llm.token_pieces import tokenize_into_pieces
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    load_sample_texts,
    get_tokenizer_path,
)
from tests.made_up import create_df


def reference_chunk_documents(
    rows: list[tuple], tokenizer_name: str, capacity: int
) -> list[tuple]:
    """Return ``(doc_id, piece, start, length, ids)`` rows using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            pieces.append(
                (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
            )
    return pieces


def validate_and_count_sequences(packed, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, *span in collect_sorted_rows(
        packed.select(["sequence_id", "offset", "length"])
    ):
        sequences[sequence_id].append(span)
    for spans in sequences.values():
        *starts, end = accumulate((length for _, length in spans), initial=0)
        assert starts == [offset for offset, _ in spans] and end <= capacity
    return len(sequences)


def compute_min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    choices = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    ]
    return min(
        compute_min_bin_count(rest, capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7), st.sampled_from([20, 21]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    sorted_lengths = np.sort(lengths)[::-1]
    bins = best_fit(sorted_lengths, capacity)
    assert np.bincount(bins, sorted_lengths).max() <= capacity
    volume_bound = -(-sum(lengths) // capacity)
    assert (
        volume_bound
        <= bin_count_lower_bound(sorted_lengths, capacity)
        <= compute_min_bin_count(lengths, capacity)
    )
    assert compute_min_bin_count(lengths, capacity) <= bins.max() + 1


def test_lower_bound_exceeds_volume_bound_and_best_fit_picks_tightest_bin():
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([70, 70, 70, 35, 35]), 100) == 4
    assert best_fit(np.array([7, 4, 4, 2]), 10).tolist() == [0, 1, 1, 1]


def test_exchanges_reduce_sequence_count_regardless_of_partitioning(large_spark):
    rng = random.Random(0)
    rows = [(key, 0, rng.randint(15, 60)) for key in range(1_500)]
    pieces_df = create_df(large_spark, "key long, piece int, length long", rows)
    baseline, with_exchanges = (
        pack_pieces(pieces_df, 100, 60, exchanges).toArrow() for exchanges in (0, 2)
    )
    assert not all(baseline["certified"].to_pylist())
    assert validate_and_count_sequences(
        with_exchanges, 100
    ) < validate_and_count_sequences(baseline, 100)
    assert_rows_equal(with_exchanges.select(pieces_df.columns), rows)
    assert_rows_equal(pack_pieces(pieces_df.repartition(4), 100, 60), with_exchanges)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_edge_case_rows_match_reference_token_ids(spark, name):
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, make_edge_case_rows()),
        get_tokenizer_path(name),
        512,
        end_id=1,
    )
    actual = [
        (
            p.doc_id,
            p.piece,
            512 * p.piece,
            p.length,
            row.ids[4 * p.offset :][: 4 * p.length],
        )
        for row in assemble_sequences(pack_pieces(pieces_df, 512)).collect()
        for p in row.pieces
    ]
    assert sorted(map(repr, actual)) == sorted(
        map(repr, reference_chunk_documents(make_edge_case_rows(), name, 512))
    )


def test_random_unicode_text_matches_reference_token_ids(spark):
    rng = random.Random(0)
    tokenizer_name = queries.PACKING_TOKENIZER
    common_fragments = [
        *"JjSs'.,!\"  \u030c\u0301\xa0ßİΣ7",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ] * 40
    alphabet = [*map(chr, range(0x540)), *common_fragments]
    rows = [(doc_id, "".join(rng.choices(alphabet, k=500))) for doc_id in range(200)]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows).coalesce(1),
        get_tokenizer_path(tokenizer_name),
        4096,
        end_id=1,
    )
    assert_rows_equal(
        pieces_df.drop("key"), reference_chunk_documents(rows, tokenizer_name, 4096)
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert_rows_equal(queries.packing_plan(create_documents_df(spark)), [])
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(
            create_df(spark, "key long, piece int, length long", [(1, 0, 11)]), 10
        )


def test_sample_packs_within_one_sequence_of_volume_bound(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir).toArrow()
    capacity = 4096
    pieces = reference_chunk_documents(
        list(load_sample_texts(sample_dir).items()), queries.PACKING_TOKENIZER, capacity
    )
    assert_rows_equal(
        packed.select(range(5)), [(*piece, zlib.crc32(ids)) for *piece, ids in pieces]
    )
    assert (
        validate_and_count_sequences(packed, capacity)
        < sum(piece[3] for piece in pieces) / capacity + 2
    )
