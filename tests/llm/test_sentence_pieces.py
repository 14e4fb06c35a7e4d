"""Test encoding and decoding against the SentencePiece library."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from flightlake.llm import queries
from flightlake.llm.arrays import to_lists
from flightlake.llm.piece_codec import PieceDecoder, PieceEncoder, parse_model
from flightlake.llm.sentence_pieces import decode_documents, encode_documents
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    load_sample_texts,
    get_tokenizer_path,
)
from tests.made_up import create_df

# Repeated characters produce tied scores, and suffixes force longest-match search to backtrack.
FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "-" * 5,
    "=",
    "the",
    "re",
    "ation",
    "s",
    "\r",
    "\n",
    ");",
    "é",
    "𝔘",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)
# Special tokens, byte tokens that form valid and invalid UTF-8, and tokens containing a space.
TOKEN_IDS = st.sampled_from(
    [0, 1, 2, 35, 198, 172, 229, 153, 132, 243, 259, 272, 28705]
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def encoder(model_file) -> PieceEncoder:
    return PieceEncoder(parse_model(Path(model_file).read_bytes()))


@pytest.fixture(scope="module")
def decoder(model_file) -> PieceDecoder:
    return PieceDecoder(parse_model(Path(model_file).read_bytes()))


@settings(max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_backtracking_encoder_matches_sentencepiece(encoder, library, texts):
    assert to_lists(*encoder(pa.array(texts))).to_pylist() == library.encode(texts)
    assert encoder.split(texts[0]) == encoder.merge(texts[0])


def test_encoder_matches_sentencepiece_for_entire_vocabulary(encoder, library):
    texts = [f"\n{library.id_to_piece(token_id)}" for token_id in range(len(library))]
    assert to_lists(*encoder(pa.array(texts))).to_pylist() == library.encode(texts)


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(TOKEN_IDS | st.integers(0, 31_999), max_size=8), min_size=1, max_size=5
    )
)
def test_decoder_matches_sentencepiece_for_arbitrary_ids(decoder, library, id_lists):
    texts = decoder(
        np.array(sum(id_lists, []), np.int32), np.array(list(map(len, id_lists)))
    )
    assert texts.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_rejects_model_with_normalization(model_file):
    model = parse_model(Path(model_file).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalise"):
        parse_model(model.SerializeToString())


def test_edge_case_rows_round_trip(spark, model_file, library):
    expected_ids = [
        (n, library.encode(text or "", add_eos=True))
        for n, text in make_edge_case_rows()
    ]
    encoded_df = encode_documents(
        create_documents_df(spark, make_edge_case_rows()).coalesce(1), model_file
    )
    assert_rows_equal(encoded_df, expected_ids)
    with_nulls_df = create_df(
        spark, encoded_df.schema, [*expected_ids, (20, None), (21, [None, 272])]
    )
    expected_texts = [(n, library.decode(ids)) for n, ids in expected_ids] + [
        (20, ""),
        (21, "the"),
    ]
    assert_rows_equal(
        decode_documents(with_nulls_df.coalesce(1), model_file), expected_texts
    )
    assert_rows_equal(
        encode_documents(create_documents_df(spark), model_file, decode=True), []
    )


def test_round_trip_query_digests_match_sentencepiece(spark, sample_dir, library):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = load_sample_texts(sample_dir)
    expected = [
        (
            doc_id,
            len(ids),
            compute_digest(" ".join(map(str, ids))),
            compute_digest(library.decode(ids)),
        )
        for doc_id, ids in zip(
            texts, library.encode(list(texts.values()), add_eos=True)
        )
    ]
    assert_rows_equal(queries.piece_round_trip(spark, sample_dir), expected)
