"""Tests for tree-merge exact deduplication against a reference that groups by text."""

import hashlib
import re

import duckdb
import pytest
from pyspark.sql.functions import md5, substring, unhex

from flightlake.llm import queries
from flightlake.llm.exact_dedup import (
    TreeMerge,
    drop_exact_duplicates,
    exact_duplicate_groups,
    length_and_checksum,
    whole_text,
)
from flightlake.sources.raw import raw_path
from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_documents_df, make_edge_case_rows


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text: dict[bytes, list] = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text.setdefault(re.sub(rb"\s+", b" ", (text or "").encode()), []).append(
            doc_id
        )
    return [
        (doc_id, ids[0], len(ids), index == 0, hashlib.sha256(text).digest())
        for text, ids in ids_by_text.items()
        for index, doc_id in enumerate(ids)
    ]


def test_groups_match_reference_for_edge_cases_and_whitespace(spark):
    whitespace_variants = ["a b", "a\tb", "a \r\n b", " a b", "a b ", "A b", "a b", " "]
    rows = [*make_edge_case_rows(), *enumerate(whitespace_variants, 20)]
    assert_rows_equal(
        exact_duplicate_groups(create_documents_df(spark, rows)),
        reference_exact_dedup(rows),
    )


def test_multi_round_merge_handles_skewed_data(large_spark):
    rows = [(900 - n, f"text {n % 200}" if n % 3 else "hot") for n in range(900)]
    docs_df = create_documents_df(large_spark, rows).repartition(5)
    assert_rows_equal(
        exact_duplicate_groups(docs_df, TreeMerge(fan_in=2, run_rows=60)),
        reference_exact_dedup(rows),
    )


@pytest.mark.parametrize("witness", [length_and_checksum, whole_text])
def test_secondary_check_resolves_hash_collisions(spark, witness):
    weak_hash_merge = TreeMerge(
        3, 100, lambda text: unhex(substring(md5(text), 1, 2)), witness
    )
    docs_df = create_documents_df(
        spark, [(n, f"text {n % 400}") for n in range(600)]
    ).repartition(4)
    assert_rows_equal(
        drop_exact_duplicates(docs_df, weak_hash_merge), docs_df.filter("doc_id < 400")
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(exact_duplicate_groups(create_documents_df(spark)), [])


def test_query_matches_reference_sql(spark, sample_dir):
    table = duckdb.read_parquet(raw_path(sample_dir, "documents"))
    expected = table.query("documents", queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_rows_equal(queries.exact_duplicates(spark, sample_dir), expected)
