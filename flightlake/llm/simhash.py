"""SimHash fingerprinting and Hamming radius search. Runs entirely in the JVM.

Based on Charikar (2002), and Manku, Jain and Das Sarma (2007).
"""

from itertools import combinations, pairwise
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    col,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
    xxhash64,
)

from flightlake.llm.documents import wrap_with_key, select_keyed_texts
from flightlake.operators.joins import lookup

BITS = 64
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

# Longer words are rarer and more informative. Unlike corpus frequency, length is a stable weight.
_MAX_WEIGHT = 10
# A text's total word weight is at most its lowercased byte length. Below this size the total
# fits in 15 bits; for any text it fits in 31.
SHORT_TEXT_BYTES = 2**14


def words_of(text: Column | str) -> Column:
    """Extract lowercase words, defined as runs of letters and digits."""
    return regexp_extract_all(lower(text), lit(f"[{WORD_CHARACTERS}]+"), 0)


def joined_words(text: Column | str) -> Column:
    """Return ``words_of(text)`` joined by single spaces, without allocating a string per word."""
    # List the most common characters first to avoid looking up their Unicode category.
    pattern = f"([[{ascii_lowercase} ][{WORD_CHARACTERS}]]*)[^{WORD_CHARACTERS}]*"
    spaced = trim(regexp_replace(lower(text), pattern, "$1 "))
    return when(spaced.contains("  "), regexp_replace(spaced, "  +", " ")).otherwise(
        spaced
    )


def simhash(rows: DataFrame, short: bool = False) -> DataFrame:
    """Replace the ``words`` array with its ``fingerprint``. Other columns must form a unique key.

    Each distinct word adds its weight for the bits set in its hash and subtracts it for the rest.
    A fingerprint bit is set if its total is positive. Words are weighted by their capped byte
    length, while numbers have weight 1 so that dates and counters have little effect.

    Each 64-bit sum packs the counters for two bits, or for four if all texts are ``short``.
    """
    keys = [name for name in rows.columns if name != "words"]
    weight = f"if(word >= 'A', least(octet_length(word), {_MAX_WEIGHT}), int(word IS NOT NULL))"
    lane_bits = 16 if short else 32
    lsb_mask = f"{sum(2**bit for bit in range(0, BITS, lane_bits))}L"
    # Non-nullable sums keep the generated code small.
    packed_sums = [
        f"ifnull(sum((shiftright(hash, {n}) & {lsb_mask}) * weight), 0)"
        for n in range(lane_bits)
    ]
    # Adding this bias sets a lane's second-highest bit exactly when it has over half the weight.
    bias = f"({2 ** (lane_bits - 2) - 1} - shiftright(ifnull(sum(weight), 0), 1)) * {lsb_mask}"
    bit_exprs = [
        f"shiftleft(shiftright({packed_sum} + {bias}, {lane_bits - 2}) & {lsb_mask}, {bit})"
        for bit, packed_sum in enumerate(packed_sums)
    ]
    return (
        rows.select(*keys, explode_outer(array_distinct("words")).alias("word"))
        .selectExpr(
            *keys, "xxhash64(word) AS hash", f"coalesce(bigint({weight}), 0) AS weight"
        )
        .groupBy(*keys)
        .agg(expr(" | ".join(bit_exprs)).alias("fingerprint"))
    )


def fingerprint_documents(
    docs: DataFrame, key_cols: list[str] | None = None
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit ``fingerprint`` of the full text for each input row.

    Null text and text without words have fingerprint 0. Null and duplicate ids are preserved, and
    other columns are dropped. Columns known to form a unique key may be passed as ``key_cols`` and
    are returned instead of ``doc_id``. Only the partial weight sums are shuffled.
    """
    if key_cols:
        return simhash(docs.select(*key_cols, words_of("text").alias("words")))
    texts = select_keyed_texts(wrap_with_key(docs.select("doc_id", "text")))
    return fingerprint_documents(texts, ["key", "doc_id"]).drop("key")


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(col(left_col).bitwiseXOR(col(right_col))) / BITS


def hamming_join(
    queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return all (``query``, ``fingerprint``) pairs with Hamming ``distance`` at most ``radius``.

    Both inputs need a ``fingerprint`` column and may be the same table. Inputs are deduplicated, so
    each pair is returned once, and nulls never match. More ``blocks`` give the same result using
    more tables with fewer false candidates; six is suitable for billions of fingerprints.
    """
    masks = table_masks(radius, blocks)

    def build_tables(df: DataFrame) -> DataFrame:
        entries = explode_table_masks(
            df.select("fingerprint").dropna().distinct(), masks
        )
        return entries.withColumn("bucket", bucket("mask", "fingerprint"))

    xor_expr = "(query ^ fingerprint)"
    when_clauses = " ".join(
        f"WHEN ({xor_expr} & {mask}L) = 0 THEN {mask}L" for mask in masks
    )
    # A pair can match in several tables; keep only the first match to avoid duplicates.
    join_condition = (
        f"bit_count({xor_expr}) <= {radius} AND mask = CASE {when_clauses} END"
    )
    query_buckets = build_tables(queries).selectExpr("bucket", "fingerprint AS query")
    pairs = lookup(
        build_tables(fingerprints), query_buckets, "bucket", "inner", join_condition
    )
    return pairs.selectExpr(
        "query", "fingerprint", f"bit_count({xor_expr}) AS distance"
    )


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return each permuted table's prefix mask, one per combination of ``blocks - radius`` blocks.

    Fingerprints within ``radius`` bits match exactly under at least one mask. A join does not need
    sorted tables, so the blocks are masked in place instead of being moved to the front.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(f"cannot search a radius of {radius} with {blocks} blocks")
    boundaries = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in masks]


def explode_table_masks(rows: DataFrame, masks: list[int]) -> DataFrame:
    """Replicate each row once per table, adding that table's ``mask``."""
    return rows.selectExpr(
        "*", f"explode(array({', '.join(f'{m}L' for m in masks)})) AS mask"
    )


def bucket(mask_col: str, fingerprint_col: str) -> Column:
    """Hash a table's mask and the masked fingerprint into a single join key."""
    return xxhash64(mask_col, col(fingerprint_col).bitwiseAND(col(mask_col)))
