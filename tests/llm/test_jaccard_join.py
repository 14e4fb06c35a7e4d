"""Tests for the shingle-based Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import pytest

from flightlake.llm import queries
from flightlake.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from flightlake.sources.raw import raw_path
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    find_connected_components,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)


def make_shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_jaccard_clusters(texts: list[str], join: JaccardJoin) -> list[tuple]:
    shingle_sets = [make_shingles(text, join.width) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= join.percent * len(left | right)
    ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            find_connected_components(len(shingle_sets), edges),
        )
    )


def make_near_threshold_texts() -> list[str]:
    """Generate sliding windows, edited copies and passage mixes, many near the Jaccard threshold."""
    rng = random.Random(0)
    passages = [generate_text(n, 6 + 9 * n) for n in range(5)]
    texts = ["a b", "A  b", "a b c", "", "a " * 9, "a " * 5] * 2
    for group_id in range(4):
        base_words = words(f"family {group_id}", 150)
        for _ in range(25):
            start = rng.randrange(90)
            texts.append(" ".join(base_words[start : start + rng.randint(40, 60)]))
            edited_words = base_words[:80]
            for _ in range(rng.randrange(5)):
                edited_words[rng.randrange(0, 80, 8)] = "typo"
            texts.append(" ".join(edited_words))
    texts += [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(50)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(tile_load=1_000), JaccardJoin(2, 90, orders=5)],
    ids=str,
)
def test_groups_match_brute_force(spark, join):
    texts = make_near_threshold_texts()
    docs_df = create_documents_df(spark, enumerate(texts)).repartition(3)
    assert_rows_equal(
        near_duplicate_groups(docs_df, join), brute_force_jaccard_clusters(texts, join)
    )


def test_threshold_is_inclusive_and_first_document_per_group_is_kept(large_spark):
    words_a = words("one", 104)
    words_b = words("other", 104)
    word_lists = [words_a[:79], words_a, words_b[:78], words_b, *[words_a] * 20, [], []]
    docs_df = create_documents_df(large_spark, enumerate(map(" ".join, word_lists)))
    assert_rows_equal(
        drop_near_duplicates(docs_df), docs_df.filter("doc_id IN (0, 2, 3, 24, 25)")
    )


def test_edge_case_rows_are_grouped_only_when_texts_are_duplicates(spark):
    duplicate_text = make_edge_case_rows()[8][1]
    expected = [
        (doc_id, len(make_shingles(text)), 8 if text == duplicate_text else doc_id)
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        near_duplicate_groups(create_documents_df(spark, make_edge_case_rows())),
        expected,
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(near_duplicate_groups(create_documents_df(spark)), [])


def test_query_matches_reference_sql(spark, sample_dir):
    table = duckdb.read_parquet(raw_path(sample_dir, "documents"))
    expected = table.query("documents", queries.NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_rows_equal(queries.near_duplicates(spark, sample_dir), expected)
