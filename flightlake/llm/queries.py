"""Queries that run the corpus operators with production settings on a directory of tables.

The tables are ``documents``, ``labels`` and ``pages``. Tokenizer files are loaded from
``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
)

from flightlake.llm.documents import or_empty
from flightlake.llm.exact_dedup import exact_duplicate_groups
from flightlake.llm.html_extraction import extract_main_text
from flightlake.llm.jaccard_join import near_duplicate_groups
from flightlake.llm.language_model import score_documents, train_language_model
from flightlake.llm.line_dedup import dedupe_lines
from flightlake.llm.packing import pack_pieces
from flightlake.llm.quality import quality_score, train_quality_model
from flightlake.llm.sentence_pieces import encode_documents
from flightlake.llm.sharding import assign_shards
from flightlake.llm.token_pieces import tokenize_into_pieces
from flightlake.sources.layout import spread
from flightlake.sources.raw import raw_path

SHARDS = 16
SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Equivalent DuckDB SQL for the two duplicate detection queries.
EXACT_DUPLICATES_SQL = (files(__package__) / "sql" / "exact_duplicates.sql").read_text(
    "utf-8"
)
NEAR_DUPLICATES_SQL = (files(__package__) / "sql" / "near_duplicates.sql").read_text(
    "utf-8"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(raw_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def held_out(n_folds: int) -> Column:
    """Flag documents in the one fold out of ``n_folds`` that is excluded from training."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1).alias("held_out")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(3))
    )
    scores = docs.select("doc_id", held_out(3), quality_score(model).alias("score"))
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~held_out(5)))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(5),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document's text."""
    return dedupe_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in shards of equal row count, stratified by source."""
    text_bytes = or_empty("text").cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = assign_shards(manifest, SHARDS).drop("source")
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS).drop("key")


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    model_path = _tokenizer_file(tokenizer_dir, PIECE_MODEL)
    return encode_documents(
        read_documents(spark, data_dir), model_path, decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and identify the one to keep in each group."""
    groups = exact_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def _tokenizer_file(folder: str | None, name: str) -> str:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(folder, name)
