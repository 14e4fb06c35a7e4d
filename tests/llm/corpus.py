"""Test document helpers. All words, junk and edge-case texts defined here are synthetic."""

import os
import random
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flightlake.sources.raw import raw_path
from tests.made_up import create_df

# Column names that collide with the ones the operators create.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "count",
    "score",
    "words",
    "group",
    "rank",
    "lines",
    "n_removed",
    "a.b",
]


def words(seed: object, num_words: int) -> list[str]:
    """Generate seeded random words that rarely repeat, within or across seeds."""
    rng = random.Random(str(seed))
    lengths = [rng.randint(4, 9) for _ in range(num_words)]
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def generate_text(seed: object, num_words: int) -> str:
    """Generate a line of space-separated random words."""
    return " ".join(words(seed, num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and long texts with null, duplicate and extreme IDs."""
    duplicate_text = generate_text("twice", 30)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Ünï cödé ΟΔΟΣ 漢字 😀 \0 ▁ <s> <|endoftext|> é �"),
        (6, "\n".join(generate_text(line_number, 100) for line_number in range(300))),
        (7, "x" * 50_000),
        (8, duplicate_text),
        (8, duplicate_text),
        (8, generate_text("same id", 30)),
        (None, duplicate_text),
        (None, generate_text("no id", 30)),
        (None, None),
        (-(2**63), generate_text("lowest", 10)),
        (2**63 - 1, generate_text("highest", 10)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus null-filled ``CONFLICTING_COLUMNS``."""
    extra_fields = [f"`{name}` string" for name in CONFLICTING_COLUMNS]
    return create_df(
        spark, ", ".join(["doc_id long", "text string", *extra_fields]), rows
    )


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    """Load the sample document texts, keyed by ``doc_id``."""
    table = pq.read_table(raw_path(sample_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels
