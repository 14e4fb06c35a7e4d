"""Language-agnostic text quality features based on characters, words, lines and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightlake.llm.arrays import (
    byte_lengths,
    from_binary,
    from_lists,
    list_parent_indices,
    find_runs,
    segment_sums,
)
from flightlake.llm.words import Words, shingle_hashes, split_words

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+=@\\^_`|~",
    "bracket": b"<>[]{}",
    "non_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3
_SHORT_LINE_BYTES = 30
_CODE_BITS = 40

Statistics = dict[str, np.ndarray]


def text_statistics(texts: pa.Array) -> Statistics:
    """Compute named statistics over each full text. All are finite; 0/0 ratios are returned as 0."""
    return (
        _byte_statistics(texts)
        | _word_statistics(split_words(pc.ascii_lower(texts)))
        | _line_statistics(texts)
    )


def _byte_statistics(texts: pa.Array) -> Statistics:
    data, sizes = from_binary(texts, np.uint8)
    bin_indices = np.repeat(np.arange(len(sizes)) * 256, sizes)
    bin_indices += data
    counts = np.bincount(bin_indices, minlength=256 * len(sizes)).reshape(-1, 256)
    freqs = _safe_ratio(counts, sizes[:, None])
    return {
        "bytes": sizes,
        "byte_entropy": -(freqs * np.log2(np.where(counts > 0, freqs, 1))).sum(axis=1),
        **{
            f"{name}_share": freqs[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(words: Words) -> Statistics:
    sizes = byte_lengths(words.distinct)
    mean_size = _mean_per_text(words, sizes)
    repeated_word_ratio, top_word_ratio = _repetition_ratios(words.codes, words.lengths)
    repeated_trigram_ratio, top_trigram_ratio = _repetition_ratios(
        *shingle_hashes(words, 3)
    )
    return {
        "words": words.lengths,
        "mean_word_bytes": mean_size,
        "word_bytes_variance": _mean_per_text(words, sizes**2) - mean_size**2,
        "short_word_share": _mean_per_text(words, sizes <= _SHORT_WORD_BYTES),
        "letters_only_word_share": _mean_per_text(
            words, pc.utf8_is_alpha(words.distinct)
        ),
        "repeated_word_share": repeated_word_ratio,
        "top_word_share": top_word_ratio,
        "repeated_triple_share": repeated_trigram_ratio,
        "top_triple_share": top_trigram_ratio,
    }


def _line_statistics(texts: pa.Array) -> Statistics:
    lines = Words.of(*from_lists(pc.split_pattern(texts, "\n")))
    sizes = byte_lengths(lines.distinct)
    return {
        "lines": lines.lengths,
        "mean_line_bytes": _mean_per_text(lines, sizes),
        "short_line_share": _mean_per_text(lines, sizes <= _SHORT_LINE_BYTES),
        "sentence_line_share": _mean_per_text(lines, pc.ends_with(lines.distinct, ".")),
        "repeated_line_share": _repetition_ratios(lines.codes, lines.lengths)[0],
    }


def _mean_per_text(parts: Words, values_by_code: np.ndarray | pa.Array) -> np.ndarray:
    return _safe_ratio(
        segment_sums(np.asarray(values_by_code)[parts.codes], parts.lengths),
        parts.lengths,
    )


def _repetition_ratios(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's duplicate ratio and the relative frequency of its most common code."""
    pairs = np.sort(
        list_parent_indices(lengths) << _CODE_BITS
        | codes.astype(np.int64) & (2**_CODE_BITS - 1)
    )
    starts, counts = find_runs(pairs)
    parent_indices = pairs[starts] >> _CODE_BITS
    max_counts = np.zeros_like(lengths)
    np.maximum.at(max_counts, parent_indices, counts)
    n_duplicates = lengths - np.bincount(parent_indices, minlength=len(lengths))
    return _safe_ratio(n_duplicates, lengths), _safe_ratio(max_counts, lengths)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
