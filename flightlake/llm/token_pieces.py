"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from flightlake.llm.arrays import (
    chunk_batches,
    list_parent_indices,
    concat_ranges,
    to_binary,
    append_to_lists,
)
from flightlake.llm.documents import wrap_with_key, select_keyed_texts
from flightlake.llm.tokenizing import build_text_encoder

_PIECES_SCHEMA = "key long, doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split only where the ids exceed ``capacity``.

    Each piece has its document's ``doc_id`` and unique ``key``, a ``piece`` index, its ``start``
    and ``length`` in tokens, and its ``ids`` as little-endian 32-bit integers. Null or empty text
    yields one piece containing only ``end_id``. Duplicate rows and null ids get their own pieces.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver and sent to the tasks.
    """
    tokenize = partial(
        _tokenize_and_split, Path(tokenizer_file).read_text("utf-8"), capacity, end_id
    )
    texts = select_keyed_texts(wrap_with_key(docs.select("doc_id", "text")))
    return texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        tokenize, _PIECES_SCHEMA
    )


def _tokenize_and_split(
    definition: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = None
    for chunk in chunk_batches(batches):
        encode = encode or build_text_encoder(definition)
        ids, lengths = append_to_lists(*encode(chunk["text"]), end_id)
        n_pieces = -(-lengths // capacity)
        row_indices = list_parent_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        piece_lengths = np.minimum(
            lengths[row_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row_indices),
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": to_binary(ids, piece_lengths),
            }
        )
