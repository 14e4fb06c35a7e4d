"""Fast batch encoding that produces the same token ids as the ``tokenizers`` library.

If the tokenizer drops whitespace, each distinct word is encoded once. Alphabetic words, which make
up most of any corpus, then use vectorized BPE, and only the rest fall back to the library.
"""

import json
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flightlake.llm.arrays import (
    RaggedArray,
    from_binary,
    list_offsets,
    segment_sums,
    to_binary,
)
from flightlake.llm.words import WordEncoder, split_words

# Letters from the Latin, Greek and Cyrillic blocks, and common trailing punctuation.
_LETTERS = "".join(
    c for c in map(chr, range(0x530)) if c.swapcase() != c and c.lower().isalpha()
)
_PUNCTUATION = '.,;:!?")#$%&*'
# Vectorized BPE takes one iteration per merge, so longer words fall back to the library.
_MAX_STEM_LENGTH = 40
_PLAIN_WORD_PATTERN = f"^(?P<stem>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]*)$"
_PROBE_TEXT = " ".join(
    [
        "\tIt's  unquestionably\r\n4\x0b5\x0caaaaaaa\n",
        *(f"Word{suffix}" for suffix in [*_PUNCTUATION, _PUNCTUATION]),
        *(_LETTERS[start : start + 3] for start in range(len(_LETTERS))),
    ]
)


def build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], RaggedArray]:
    """Build a function that encodes texts to token ids, without special tokens.

    The fast path is used only if it matches the library on a probe text covering all ``_LETTERS``.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if model.get("end_of_word_suffix") and tokenizer.pre_tokenizer:
        word_encoder = WordEncoder(
            partial(_encode_words, tokenizer, _VectorizedBPE(tokenizer, model))
        )
        probe = pa.array([_PROBE_TEXT])
        if np.array_equal(
            word_encoder(split_words(probe))[0], _encode_texts(tokenizer, probe)[0]
        ):
            return lambda texts: word_encoder(split_words(texts))
    return partial(_encode_texts, tokenizer)


class _VectorizedBPE:
    """Byte-level BPE with an end-of-word suffix, vectorized over a batch of words."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._results = np.array([vocab[left + right] for left, right in pairs])
        self._inside, self._at_end = np.zeros((2, 256), np.int64)
        (byte_symbols, _), *_ = tokenizer.pre_tokenizer.pre_tokenize_str(
            _LETTERS.lower()
        )
        for byte, symbol in zip(_LETTERS.lower().encode(), byte_symbols):
            self._inside[byte], self._at_end[byte] = vocab.get(symbol, 0), vocab.get(
                symbol + suffix, 0
            )

    def __call__(self, words: pa.Array) -> pa.Array:
        """Repeatedly merge each word's lowest-rank pair, leftmost on ties, until none is left."""
        data, sizes = from_binary(words, np.uint8)
        lengths = sizes[sizes > 0]
        positions = np.arange(len(data))
        output_ids = np.full(len(data), -1)
        symbols = self._inside[data]
        ends = list_offsets(lengths)[1:] - 1
        no_rank = len(self._results)
        symbols[ends] = self._at_end[data[ends]]
        while len(lengths):
            offsets = list_offsets(lengths)
            ranks = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            ranks[offsets[1:] - 1] = ranks[ranks < 0] = no_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < no_rank
            merge_indices = best_pairs[can_merge] & (2**32 - 1)
            is_active = np.repeat(can_merge, lengths)
            output_ids[positions[~is_active]] = symbols[~is_active]
            symbols[merge_indices], is_active[merge_indices + 1] = (
                self._results[ranks[merge_indices]],
                False,
            )
            symbols = symbols[is_active]
            positions = positions[is_active]
            lengths = lengths[can_merge] - 1
        return to_binary(
            output_ids[output_ids >= 0].astype("<i4"),
            segment_sums(output_ids >= 0, sizes),
        )


def _encode_words(
    tokenizer: Tokenizer, merges: _VectorizedBPE, words: pa.Array
) -> pa.Array:
    words = words.cast(pa.string())
    short_words = pc.if_else(
        pc.less_equal(pc.binary_length(words), _MAX_STEM_LENGTH), words, None
    )
    stems, punctuation = pc.extract_regex(short_words, _PLAIN_WORD_PATTERN).flatten()
    stems = pc.utf8_lower(stems.fill_null("")).dictionary_encode()
    remainders = pc.coalesce(punctuation, words).dictionary_encode()
    return pc.binary_join_element_wise(
        merges(stems.dictionary).take(stems.indices),
        to_binary(*_encode_texts(tokenizer, remainders.dictionary)).take(
            remainders.indices
        ),
        b"",
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), "<i4"
    )
    return ids, np.fromiter(map(len, encodings), np.int64)
