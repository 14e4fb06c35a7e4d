"""Tests for key auditing, deduplication and matching, and the related data quality checks."""

import pytest

from flightlake.errors import KeyConstraintError, EmptyStageError
from flightlake.operators import gates, keys
from tests.comparison import assert_rows_equal, get_single_row
from tests.made_up import create_df

ROWS = [
    ("b", 2, "full"),
    ("b", 1, None),
    (None, 4, "x"),
    (None, 3, "y"),
    ("\t", 5, "z"),
]
ROWS += [
    ("a", None, "unordered"),
    ("a", 7, "newer"),
    ("a", 7, "newer"),
    ("A", 8, "other"),
]


@pytest.fixture
def rows(any_spark):
    return create_df(any_spark, "key string, n int, text string", ROWS).repartition(3)


def create_keys_df(spark, *values):
    return create_df(spark, "key string", zip(values))


def test_dedupe_by_key_keeps_one_intact_row_per_key(rows):
    unique_rows = [ROWS[4], ROWS[8]]
    assert_rows_equal(
        keys.dedupe_by_key(rows, "key", ["n"]),
        [ROWS[1], ROWS[3], ROWS[5], *unique_rows],
    )
    assert_rows_equal(
        keys.dedupe_by_key(rows, "key", ["n"], "last"),
        [ROWS[0], ROWS[2], ROWS[6], *unique_rows],
    )


def test_key_audit_counts_null_as_one_key(rows):
    expected_counts = {
        "n_rows": 9,
        "null_keys": 2,
        "blank_keys": 1,
        "repeated_keys": 3,
        "surplus_rows": 4,
    }
    assert get_single_row(keys.key_audit(rows, "key")) == expected_counts
    assert get_single_row(keys.key_audit(rows.limit(0), "key")) == dict.fromkeys(
        expected_counts, 0
    )


def test_duplicate_key_rows_are_sorted_with_null_keys_last(rows):
    duplicate_rows = keys.find_duplicate_key_rows(rows, "key", then_by=["n"]).collect()
    assert [(row.key, row.n, row.key_count) for row in duplicate_rows] == [
        *[("a", None, 3), ("a", 7, 3), ("a", 7, 3)],
        *[("b", 1, 2), ("b", 2, 2)],
        *[(None, 3, 2), (None, 4, 2)],
    ]


def test_key_matching_is_exact_and_excludes_nulls(spark):
    input_dfs = create_keys_df(spark, "a", "a", "A", " ", None), create_keys_df(
        spark, "a", "a", " ", "c", "d", None
    )
    assert_rows_equal(keys.matched_keys(*input_dfs, "key"), [("a",), (" ",)])
    assert_rows_equal(keys.unmatched_keys(*input_dfs, "key"), [("A",)])
    expected_coverage = {
        "in_states": 3,
        "in_registry": 4,
        "in_both": 2,
        "states_only": 1,
    }
    assert get_single_row(keys.key_coverage(*input_dfs, "key")) == expected_coverage


@pytest.mark.parametrize(
    ("values", "error"),
    [
        ([], EmptyStageError),
        (["a", None], KeyConstraintError),
        (["a", "a"], KeyConstraintError),
    ],
)
def test_require_unique_key_rejects_empty_input_nulls_and_duplicates(
    spark, values, error
):
    with pytest.raises(error, match="the stage"):
        gates.require_unique_key(create_keys_df(spark, *values), "key", "the stage")


def test_quality_checks_return_valid_input_and_reject_empty_input(spark):
    valid_df = create_keys_df(spark, "a", " ")
    assert (
        gates.require_unique_key(valid_df, "key", "")
        is gates.require_non_empty(valid_df, "")
        is valid_df
    )
    with pytest.raises(ValueError, match="the stage has no rows"):
        gates.require_non_empty(create_keys_df(spark), "the stage")
