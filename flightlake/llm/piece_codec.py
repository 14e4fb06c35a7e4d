"""A backtracking encoder and a decoder for SentencePiece BPE models.

BPE repeatedly merges the highest-scoring adjacent pair (leftmost on ties) until no merge applies.
A sequence of pieces is the BPE encoding if and only if re-encoding the text of each adjacent pair
yields that same pair. The encoding can therefore be found left to right: try the longest piece,
then shorter ones, and backtrack when none is compatible with the previous piece. At most one
sequence reaches each position, so failed positions are never retried and the search runs in linear
time.
"""

import re
import struct
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightlake.llm.arrays import (
    RaggedArray,
    from_binary,
    list_offsets,
    list_parent_indices,
    to_binary,
)
from flightlake.llm.words import WordEncoder, Words

# SentencePiece's whitespace marker, and its enum values for piece types and the BPE model type.
_SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

_NO_PIECE_SCORE = float("-inf")
_PAIR_CACHE_SIZE = 2**18
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def parse_model(model_bytes: bytes):
    """Parse a serialised model. Raises ``ValueError`` if its output can't be reproduced exactly."""
    # Import locally because the generated protobuf class cannot be serialised to executors.
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if trainer.model_type != _BPE_MODEL_TYPE or not trainer.byte_fallback:
        raise ValueError("the model must be of the merge type, with byte fallback")
    if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
        raise ValueError("the model must not normalise its input")
    if trainer.treat_whitespace_as_suffix or not normalizer.add_dummy_prefix:
        raise ValueError(
            "the model must put a space before each word, the first included"
        )
    if {piece.type for piece in model.pieces} - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
        raise ValueError("the model must not have user-defined or unused pieces")
    return model


class PieceEncoder:
    """Encodes texts as token IDs."""

    def __init__(self, model):
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        for token_id, entry in enumerate(model.pieces):
            if entry.type == _NORMAL:
                piece = entry.piece.replace(_SPACE, " ")
                self._ids[piece], self._scores[piece] = (
                    struct.pack("<i", token_id),
                    entry.score,
                )
            elif entry.type == _BYTE:
                self._byte_ids[_parse_byte_piece(entry.piece)] = struct.pack(
                    "<i", token_id
                )

        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()
        self._shorter = {
            piece: self._longest_prefix(piece) for piece in self._automaton
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merges_back)
        self._by_segment = WordEncoder(self._encode_segments)

        # It is safe to split between two bytes that are never adjacent in a piece or a character.
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            self._apart[first, second] = False

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return all token IDs and the count per text. Each distinct segment is encoded once."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE, " "), " "
        )
        data, sizes = from_binary(
            pc.if_else(pc.equal(texts, ""), "", prefixed), np.uint8
        )
        text_offsets = list_offsets(sizes)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary(data, np.diff(segment_offsets))
        return self._by_segment(
            Words.of(segments, np.diff(np.searchsorted(segment_offsets, text_offsets)))
        )

    def split(self, text: str) -> list[str]:
        """Split text into BPE pieces by backtracking. Each unknown character is its own piece."""
        longest_match = [*text, ""]
        for end, (offset, piece) in self._automaton.iter(text):
            longest_match[end - offset] = piece
        failed_bitmap = bytearray(len(text) // 8 + 1)
        is_compatible = self._compatible
        get_prefix = self._shorter.get
        pieces = [""]
        position = 0
        piece = longest_match[0]
        while position < len(text):
            end = position + len(piece)
            if not failed_bitmap[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest_match[end]
                continue
            while not (piece := get_prefix(piece)):
                failed_bitmap[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces[1:]

    def merge(self, text: str) -> list[str]:
        """Split a short text into pieces by applying BPE merges directly."""
        parts, get_score = list(text), self._scores.get
        scores = [
            get_score(left + right, _NO_PIECE_SCORE) for left, right in pairwise(parts)
        ]
        while scores and (best_score := max(scores)) > _NO_PIECE_SCORE:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], _NO_PIECE_SCORE)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], _NO_PIECE_SCORE)
        return parts

    def _merges_back(self, previous: str, piece: str) -> bool:
        return self.merge(previous + piece) == (
            [previous, piece] if previous else [piece]
        )

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:size] for size in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._ids), piece[0])

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False)
        get_id = self._ids.get
        ids = [
            b"".join([get_id(piece) or self._as_bytes(piece) for piece in pieces])
            for pieces in map(self.split, texts)
        ]
        return pa.array(ids, pa.binary())

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


class PieceDecoder:
    """Decodes token IDs, skipping control pieces and mapping each invalid UTF-8 byte to U+FFFD."""

    def __init__(self, model):
        def get_surface_bytes(entry) -> bytes:
            if entry.type == _BYTE:
                return bytes([_parse_byte_piece(entry.piece)])
            special_surfaces = {_CONTROL: "", _UNKNOWN: model.trainer_spec.unk_surface}
            return special_surfaces.get(
                entry.type, entry.piece.replace(_SPACE, " ")
            ).encode()

        self._surfaces = pa.array(map(get_surface_bytes, model.pieces), pa.binary())
        self._is_control = np.array([entry.type == _CONTROL for entry in model.pieces])
        self._is_spaced = np.array(
            [entry.piece.startswith(_SPACE) for entry in model.pieces]
        )

    def __call__(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        data, sizes = from_binary(self._surfaces.take(ids), np.uint8)
        # Decode by segment, since a multi-byte character cannot span a control piece.
        text_offsets = list_offsets(lengths)
        segment_offsets = np.union1d(
            text_offsets, np.flatnonzero(self._is_control[ids]) + 1
        )
        segments = to_binary(
            data, np.diff(list_offsets(sizes)[segment_offsets])
        ).to_pylist()
        row_indices = list_parent_indices(
            np.diff(np.searchsorted(segment_offsets, text_offsets))
        )
        texts: list[list[str]] = [[] for _ in lengths]
        for row, segment, has_leading_space in zip(
            row_indices, segments, self._is_spaced[ids[segment_offsets[:-1]]]
        ):
            if segment:
                # Strip the dummy prefix space that the encoder added before the first word.
                texts[row].append(
                    _decode_utf8(
                        segment[1:] if has_leading_space and not texts[row] else segment
                    )
                )
        return pa.array(map("".join, texts), pa.string())


def _parse_byte_piece(piece: str) -> int:
    return int(piece[1:-1], 16)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
