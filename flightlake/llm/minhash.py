"""MinHash signatures of character n-grams, and LSH bands for finding similar texts.

Based on Broder (1997), and Li and König (2010). Runs entirely in the JVM. A signature is a square
grid of bytes, stored as one long per row. The probability that two signatures agree at a given
position approximates the Jaccard similarity of the texts' n-gram sets.
"""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_GRID_SIZE = 8
_BAND_SIZE = 4
SIGNATURE_COLUMNS = [f"signature_{row}" for row in range(_GRID_SIZE)]

# The n-gram width grows by one character above each of these text lengths. Short n-grams tolerate
# more edits, but long texts share them by chance.
_NGRAM_LENGTH_THRESHOLDS = (12, 24, 64, 160, 400, 1000)
# The number of hashes per n-gram doubles for each character below this width, so that short texts
# still fill every signature row.
_SINGLE_HASH_WIDTH = 6


def ngram_width(length: str) -> str:
    """Build the SQL expression that selects the n-gram width for a text length in characters."""
    return " + ".join(
        [
            "2",
            *(f"int({length} > {threshold})" for threshold in _NGRAM_LENGTH_THRESHOLDS),
        ]
    )


def minhash(df: DataFrame, id_col: str) -> DataFrame:
    """Replace ``text`` with ``SIGNATURE_COLUMNS``, the MinHash of its ``width``-character n-grams.

    The other columns, including ``width``, must uniquely identify a text. As in one-permutation
    hashing (Li, Owen and Zhang, 2012), each hash is assigned to one signature row and contributes
    only to that row's bytes.

    Those columns form the grouping key for every n-gram, so pass as few as possible. The int column
    named by ``id_col`` adds no overhead: it is packed into one long with the width and row index.
    """
    key_cols = [name for name in df.columns if name not in ("text", "width", id_col)]
    rng = random.Random(0)

    def build_byte_expr(position: int) -> str:
        min_hash = f"min(hash * {rng.getrandbits(31) | 1}L & {2**32 - 1}L)"
        return f"shiftleft(xxhash64({min_hash}) & 255, {8 * position})"

    # UTF-32 is fixed-width, so an n-gram can be sliced by offset without scanning the text.
    encoded = "encode(' ' || text || ' ', 'UTF-32') AS bytes"
    n_hashes = "shiftleft(greatest(int(length(bytes) div 4) - width + 1, 1), doublings)"
    ngram = "substring(bytes, 4 * shiftright(n, doublings) + 1, 4 * width)"
    pivot_exprs = [
        f"ifnull(max(if(part = {row}, bytes, NULL)), 0) {SIGNATURE_COLUMNS[row]}"
        for row in range(_GRID_SIZE)
    ]
    doublings = f"greatest({_SINGLE_HASH_WIDTH} - width, 0) AS doublings"
    packed_key = f"shiftleft(bigint({id_col}), 32) | shiftleft(width, 8) AS slot"
    unpack_exprs = [
        f"int(shiftright(slot, 32)) AS {id_col}",
        "int(shiftright(slot, 8) & 255) AS width",
    ]
    packed_key_with_row = f"slot | shiftright(hash, 32) & {_GRID_SIZE - 1} AS slot"
    return (
        df.selectExpr(*key_cols, packed_key, "width", encoded, doublings)
        .selectExpr("*", f"explode(sequence(0, {n_hashes} - 1)) AS n")
        .selectExpr(
            *key_cols,
            "slot",
            f"xxhash64(n & (shiftleft(1, doublings) - 1), {ngram}) AS hash",
        )
        .selectExpr(*key_cols, packed_key_with_row, f"hash & {2**32 - 1}L AS hash")
        .groupBy(*key_cols, "slot")
        .agg(expr(" | ".join(map(build_byte_expr, range(_GRID_SIZE)))).alias("bytes"))
        .selectExpr(
            *key_cols, *unpack_exprs, f"slot & {_GRID_SIZE - 1} AS part", "bytes"
        )
        .groupBy(*key_cols, id_col, "width")
        .agg(*map(expr, pivot_exprs))
    )


def band_buckets() -> list[Column]:
    """Return one bucket hash per LSH band.

    Each band is half a column or half a diagonal of the grid. Any two share at most one byte.
    """

    def extract_byte(row: int, position: int) -> str:
        return (
            f"shiftright({SIGNATURE_COLUMNS[row]}, {8 * (position % _GRID_SIZE)}) & 255"
        )

    bands = [
        ", ".join(
            extract_byte(row, position + slope * row)
            for row in range(start, start + _BAND_SIZE)
        )
        for slope in (0, 1)
        for position in range(_GRID_SIZE)
        for start in range(0, _GRID_SIZE, _BAND_SIZE)
    ]
    return [expr(f"xxhash64({band_id}, {band})") for band_id, band in enumerate(bands)]


def bit_plane(bit: int) -> Column:
    """Pack the given bit of each of the signature's 64 bytes into one long."""
    mask = int.from_bytes(b"\x01" * _GRID_SIZE)
    row_bits = (f"shiftright({name}, {bit}) & {mask}L" for name in SIGNATURE_COLUMNS)
    return expr(
        " | ".join(f"shiftleft({bits}, {row})" for row, bits in enumerate(row_bits))
    )
