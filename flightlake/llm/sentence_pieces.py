"""SentencePiece encoding and decoding of documents, matching the library's output exactly.

Neither operation shuffles. The model file is read on the driver and sent to the tasks.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from flightlake.llm.arrays import (
    chunk_batches,
    chunks,
    from_lists,
    to_lists,
    append_to_lists,
)
from flightlake.llm.documents import or_empty
from flightlake.llm.piece_codec import PieceDecoder, PieceEncoder, parse_model


def encode_documents(
    docs: DataFrame, model_file: str, add_end: bool = True, decode: bool = False
) -> DataFrame:
    """Encode the full text of each input row, returning ``doc_id`` and the token ``ids``.

    With ``decode``, the same pass also returns the decoded ``text``, which shows what the tokenizer
    loses. Null or empty text yields only the EOS id, if ``add_end`` is set. Null and duplicate
    ``doc_id`` values are preserved, and other columns are dropped.
    """
    encode = partial(_encode, _load_validated_model(model_file), add_end, decode)
    texts = docs.select(col("doc_id").cast("long"), make_valid_utf8(or_empty("text")))
    schema = "doc_id long, ids array<int>" + (", text string" if decode else "")
    return texts.toDF("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode the token ``ids`` of each input row, returning ``doc_id`` and ``text``.

    Null token ids are skipped, and a null array decodes to an empty string. An id outside the
    model's vocabulary raises an error.
    """
    df = encoded.selectExpr("bigint(doc_id)", "array_compact(ids)").toDF(
        "doc_id", "ids"
    )
    return df.mapInArrow(
        partial(_decode, _load_validated_model(model_file)), "doc_id long, text string"
    )


def _load_validated_model(model_file: str) -> bytes:
    model_bytes = Path(model_file).read_bytes()
    parse_model(model_bytes)
    return model_bytes


def _encode(
    model_file: bytes, add_end: bool, decode: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = parse_model(model_file)
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model) if decode else None
    for chunk in chunk_batches(batches):
        ids = encoder(chunk["text"])
        ids = append_to_lists(*ids, model.trainer_spec.eos_id) if add_end else ids
        columns = {"doc_id": chunk["doc_id"], "ids": to_lists(*ids)}
        yield pa.record_batch(columns | ({"text": decoder(*ids)} if decoder else {}))


def _decode(
    model_file: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoder = PieceDecoder(parse_model(model_file))
    for batch in batches:
        for row_slice in chunks(
            from_lists(batch["ids"])[1] * np.dtype(np.int32).itemsize
        ):
            ids, lengths = from_lists(batch["ids"][row_slice])
            texts = decoder(ids.to_numpy(), lengths)
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "text": texts})
