"""Test SimHash against a per-bit reference and the Hamming join against an all-pairs search."""

import random

import pytest
import regex
import xxhash
from pyspark.sql.functions import array_join

from flightlake.llm.simhash import (
    fingerprint_documents,
    joined_words,
    table_masks,
    hamming_join,
    words_of,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.made_up import create_df

SPARK_SEED = 42


def extract_normalized_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    votes = [0] * 64
    for word in {word.encode() for word in extract_normalized_words(text)}:
        weight = 1 if word[:1].isdigit() else min(len(word), 10)
        word_hash = xxhash.xxh64_intdigest(word, SPARK_SEED)
        votes = [
            vote + (weight if word_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_simhash(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "In 2024, the THE the; antidisestablishmentarian 7th!"),
    ]
    fingerprints_df = fingerprint_documents(create_documents_df(spark, rows))
    assert_rows_equal(
        fingerprints_df, [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    assert_rows_equal(fingerprint_documents(create_documents_df(spark)), [])


@pytest.mark.parametrize(("radius", "blocks"), [(0, 1), (3, 6), (5, 7)])
def test_hamming_join_returns_each_pair_within_radius_once(large_spark, radius, blocks):
    rng = random.Random(radius)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(21)
    ]
    fingerprints = {
        to_signed_int64(center ^ mask) for center in centers for mask in flip_masks
    }
    df = create_df(
        large_spark, "fingerprint long", zip([None, *fingerprints, *fingerprints])
    )
    pairs = [
        (left, right, hamming_distance(left, right))
        for left in fingerprints
        for right in fingerprints
    ]
    assert_rows_equal(
        hamming_join(df, df, radius, blocks), [p for p in pairs if p[2] <= radius]
    )


def test_handles_empty_queries_and_rejects_too_few_blocks(spark):
    df = create_df(spark, "fingerprint long", [(1,)])
    assert_rows_equal(hamming_join(df.limit(0), df), [])
    with pytest.raises(ValueError, match="radius"):
        table_masks(radius=4, blocks=4)


def test_joined_words_matches_space_separated_tokens(spark):
    # Synthetic texts cover every non-surrogate code point and random combinations of separators.
    rng = random.Random(0)
    characters = [*map(chr, [*range(0xD800), *range(0xE000, 0x110000)])]
    texts = [
        "".join(characters[start : start + 1000])
        for start in range(0, len(characters), 1000)
    ]
    texts += [
        "".join(rng.choices("aZ7  .\t\r$\\éİΣ𐐀😀", k=n % 12)) for n in range(3000)
    ]
    df = create_df(
        spark, "n long, text string", [*enumerate(texts), *make_edge_case_rows()]
    )
    is_equal = joined_words("text").eqNullSafe(array_join(words_of("text"), " "))
    assert_rows_equal(df.filter(~is_equal), [])
