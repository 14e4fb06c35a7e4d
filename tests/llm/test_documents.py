"""Tests for row keys, lineage truncation, and chunking and word splitting within a task."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flightlake.llm.arrays import chunks, from_binary
from flightlake.llm.documents import wrap_with_key, settled, unwrap_rows
from flightlake.llm.words import split_words
from tests.comparison import assert_rows_equal
from tests.llm.corpus import create_documents_df, make_edge_case_rows


def test_unique_ids_are_used_as_keys(spark):
    keyed_df = wrap_with_key(create_documents_df(spark, [(7, "a"), (-2, "b")]))
    assert_rows_equal(keyed_df.select("key", "row.text"), [(7, "a"), (-2, "b")])


def test_surrogate_keys_follow_id_order_with_nulls_last(large_spark):
    rows = (
        wrap_with_key(create_documents_df(large_spark, make_edge_case_rows()))
        .select("key", "row.doc_id")
        .collect()
    )
    non_null_ids = [doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None]
    assert len({row.key for row in rows}) == len(make_edge_case_rows())
    assert [row.doc_id for row in sorted(rows)] == [
        *sorted(non_null_ids),
        None,
        None,
        None,
    ]


def test_unwrap_rows_overwrites_column_with_same_name(spark):
    docs_df = create_documents_df(spark, [(1, "a")])
    result_df = unwrap_rows(wrap_with_key(docs_df), rank=lit(5), extra=col("key"))
    assert result_df.columns == [*docs_df.columns, "extra"]
    assert_rows_equal(result_df.select("key", "rank", "extra"), [(None, 5, 1)])


def test_settled_truncates_shuffle_lineage(large_spark):
    counts_df = settled(large_spark.range(100).groupBy(col("id") % 7).count())
    assert b"ShuffledRowRDD" not in counts_df.rdd.toDebugString()
    assert_rows_equal(counts_df.agg(F.sum("count")), [(100,)])


def test_chunks_cover_all_rows_and_only_single_row_chunks_exceed_limit():
    sizes = np.array([400, 400, 400, 5_000, 0, 0])
    assert list(chunks(sizes, 1_000)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 6),
    ]


@settings(max_examples=200)
@given(st.lists(st.text("ab é \x1c\x85\t\n\x0b\x0c\r", max_size=8), min_size=2))
def test_split_words_splits_only_on_ascii_whitespace(texts):
    column = pa.array(texts)[1:]
    expected = [text.encode().split() for text in texts[1:]]
    words = split_words(column)
    assert words.lengths.tolist() == list(map(len, expected))
    assert [words.spellings()[code] for code in words.codes] == sum(expected, [])
    assert from_binary(column, np.uint8)[0].tobytes() == "".join(texts[1:]).encode()
