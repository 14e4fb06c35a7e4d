"""Tests for column profiling and ranking values by frequency."""

import pytest

from flightlake.operators import profile, ranking
from tests.comparison import assert_rows_equal, get_single_row
from tests.made_up import create_df


@pytest.fixture
def table(spark):
    schema = "key int, `no.value` int, one string, two string, list array<int>"
    rows = [
        (1, None, "a", "", []),
        (1, None, None, " ", [1, 2]),
        (1, None, "a", None, [2, 1]),
    ]
    return create_df(spark, schema, rows)


def test_null_profile_reports_count_and_fraction(table):
    expected = [
        ("key", 0, 0.0),
        ("no.value", 3, 1.0),
        ("one", 1, 0.333),
        ("two", 1, 0.333),
    ]
    assert_rows_equal(profile.null_profile(table.drop("list")), expected)


def test_null_profile_rounds_fraction_half_up(spark):
    df = spark.range(2_000).selectExpr(
        "if(id < 1, NULL, 1) AS a", "if(id < 1001, NULL, 1) AS b"
    )
    assert_rows_equal(profile.null_profile(df), [("a", 1, 0.001), ("b", 1_001, 0.501)])


def test_cardinality_skips_nulls_and_missing_columns(table):
    cardinality_df = profile.column_cardinality(
        table, ["no.value", "one", "list", "absent"]
    )
    assert_rows_equal(
        cardinality_df, [("no.value", 0, True), ("one", 1, True), ("list", 3, False)]
    )
    assert_rows_equal(profile.column_cardinality(table, ["absent"]), [])


def test_drops_all_null_and_constant_columns_unless_protected(table):
    assert profile.drop_all_null_columns(table).columns == ["key", "one", "two", "list"]
    assert profile.drop_constant_columns(table).columns == ["two", "list"]
    pruned_df = profile.drop_constant_columns(
        table, candidates=["key", "one"], protect=["key"]
    )
    assert pruned_df.columns == ["key", "no.value", "two", "list"]


def test_drop_constant_columns_keeps_all_columns_for_empty_input(table):
    assert profile.drop_constant_columns(table.limit(0)).columns == table.columns


def test_ranking_breaks_ties_by_lowest_code_point_and_optionally_includes_null(spark):
    df = create_df(
        spark, "value string", zip(["😀", "ｚ", "a", "Z", None] * 2 + ["rare", None])
    )
    expected = [(1, "Z", 2), (2, "a", 2), (3, "ｚ", 2)]
    assert_rows_equal(ranking.top_values(df, "value", 3), expected)
    assert_rows_equal(
        ranking.top_values(df, "value", 1, include_null=True), [(1, None, 3)]
    )
    assert get_single_row(ranking.most_frequent(df, "value")) == {"value": "Z"}


def test_most_frequent_returns_placeholder_for_all_null_or_missing_column(spark):
    all_null_df = create_df(spark, "value string", [(None,)])
    assert get_single_row(ranking.most_frequent(all_null_df, "value", "none")) == {
        "value": "none"
    }
    assert get_single_row(ranking.most_frequent(all_null_df, "absent", "none")) == {
        "absent": "none"
    }
