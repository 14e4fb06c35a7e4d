"""Vectorized word splitting, hashing and encoding. Expensive steps run once per distinct word."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flightlake.llm.arrays import (
    RaggedArray,
    from_binary,
    from_lists,
    mixed,
    list_offsets,
    concat_ranges,
    segment_sums,
)

# A task clears its cache of encoded words once it exceeds this size.
_MAX_CACHED_WORDS = 500_000


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ordered ``codes`` into ``distinct``, and a word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lengths: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def spellings(self) -> list[bytes]:
        """Return the distinct words as UTF-8 bytes."""
        return self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> Words:
    """Split texts on runs of ASCII whitespace (space, and tab through carriage return)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    # Replace empty strings with null so they yield no words instead of one empty word.
    non_empty = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    return Words.of(*from_lists(pc.ascii_split_whitespace(non_empty)))


def shingle_hashes(words: Words, width: int) -> RaggedArray:
    """Return a 64-bit hash per ``width``-word shingle. A shorter, non-empty text is one shingle."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.spellings()), np.uint64)
    # Zero-pad between texts so that short texts fill a complete shingle.
    offsets = list_offsets(words.lengths + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.lengths)] = hashes[words.codes]
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles = mixed(shingles + padded[shift : shift + offsets[-1]])
    lengths = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return shingles[concat_ranges(offsets[:-1], lengths)], lengths


class WordEncoder:
    """Encode texts as token IDs with a per-word cache. Tokens must not span word boundaries.

    ``encode`` maps each uncached word to a binary value of little-endian 32-bit token IDs.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, words: Words) -> RaggedArray:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words = self._ids = pa.array([], pa.binary())
        distinct = words.distinct.cast(pa.binary())
        # Look up cached words in the batch so that the hash table is built on the smaller side.
        batch_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        ids, ids_per_word = from_binary(
            self._ids.take(cache_indices).take(words.codes), "<i4"
        )
        return ids, segment_sums(ids_per_word, words.lengths)
