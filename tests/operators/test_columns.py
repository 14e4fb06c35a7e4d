"""Tests for column renaming, selection and type coercion."""

from datetime import date

import pytest

from flightlake.operators import coercion, columns
from tests.comparison import (
    assert_expression_results,
    assert_rows_equal,
    get_single_row,
)
from tests.made_up import INF, NAN, START_EPOCH, at, create_df

RAW_COLUMN_NAMES = ["A.b  C", " Reg.\tUntil ", "ADS-B", "Größe m"]
EXPECTED_NAMES_BY_STYLE = {
    "dots": ["a_b__c", "_reg_\tuntil_", "ads-b", "größe m"],
    "strict": ["ab__c", "reguntil", "adsb", "grem"],
    "snake": ["ab_c", "reg_until", "adsb", "gre_m"],
}


def create_df_with_columns(spark, *names):
    return spark.range(1).selectExpr(*map(str, range(len(names)))).toDF(*names)


@pytest.mark.parametrize("style", EXPECTED_NAMES_BY_STYLE)
def test_normalizes_column_names_and_string_values_consistently(spark, style):
    renamed_df = columns.normalize_names(
        create_df_with_columns(spark, *RAW_COLUMN_NAMES), style
    )
    assert renamed_df.columns == EXPECTED_NAMES_BY_STYLE[style]
    assert (
        columns.normalize_names(renamed_df, style).columns
        == EXPECTED_NAMES_BY_STYLE[style]
    )
    assert_expression_results(
        spark,
        "string",
        columns.normalized_name("value", style),
        zip(RAW_COLUMN_NAMES, EXPECTED_NAMES_BY_STYLE[style]),
    )


def test_normalize_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        columns.normalize_names(create_df_with_columns(spark, "A B", "a_b"), "snake")


def test_rename_positional_skips_preserved_columns_and_validates_count(spark):
    df = create_df_with_columns(spark, "0", "snapshot_time", "1")
    assert columns.rename_positional(df, ["a", "b", "c"]).columns == [
        "a",
        "snapshot_time",
        "b",
    ]
    with pytest.raises(ValueError, match="expected 3"):
        columns.rename_positional(df, ["a", "b", "c"], exact=True)
    with pytest.raises(ValueError, match="expected 1"):
        columns.rename_positional(df, ["a"])


def test_missing_columns_are_skipped_or_added_as_null(spark):
    df = create_df_with_columns(spark, "a.b", "c")
    assert columns.select_existing(df, ["c", "absent", "a.b"]).columns == ["c", "a.b"]
    assert get_single_row(columns.add_missing_columns(df, ["c", "d"])) == {
        "a.b": 0,
        "c": 1,
        "d": None,
    }
    assert coercion.coerce_numeric(df, ["absent"]).dtypes == df.dtypes


def test_coerce_numeric_returns_null_for_invalid_and_non_finite_values(spark):
    rows = [("1.5", 1.5), ("x", INF), ("NaN", NAN), ("1d", -INF), (None, None)]
    coerced_df = coercion.coerce_numeric(
        create_df(spark, "a string, b double", rows), ["a", "b"]
    )
    assert_rows_equal(coerced_df, [(1.5, 1.5), *[(None, None)] * 4])


def test_coerce_boolean_returns_null_for_unknown_values(spark):
    rows = [("true", 1), ("No", 0), ("unknown", None)]
    coerced_df = coercion.coerce_boolean(
        create_df(spark, "a string, b int", rows), ["a", "b"]
    )
    assert_rows_equal(coerced_df, [(True, True), (False, False), (None, None)])


def test_coerce_strings_returns_null_for_nulls_and_null_tokens(spark):
    df = create_df(spark, "a string, b int", [("nan", 7), (None, None), ("NAN1", 0)])
    coerced_df = coercion.coerce_strings(df, ["a", "b"], null_tokens=["nan"])
    assert_rows_equal(coerced_df, [(None, "7"), (None, None), ("NAN1", "0")])


def test_epoch_to_timestamp_converts_epochs_and_preserves_timestamps(spark):
    rows = [
        (START_EPOCH, f"{START_EPOCH}.0", at(0)),
        (START_EPOCH * 1_000, "n/a", None),
    ]
    df = create_df(spark, "a bigint, b string, c timestamp", rows)
    assert_rows_equal(
        coercion.epoch_to_timestamp(df, df.columns), [(at(0),) * 3, (None,) * 3]
    )


def test_converts_between_dates_timestamps_and_strings_in_utc(spark):
    day = date(2024, 2, 29)
    df = create_df(
        spark, "a string, b date, c timestamp", [("2024-02-29", day, at(86_399))]
    )
    assert_rows_equal(
        coercion.coerce_timestamps(df, df.columns), [(at(0), at(0), at(86_399))]
    )
    assert_rows_equal(
        coercion.coerce_timestamps(df, df.columns, to="date"), [(day, day, day)]
    )
    formatted_df = coercion.format_temporal(df, "yyyy-MM-dd HH:mm:ss")
    assert_rows_equal(
        formatted_df, [("2024-02-29", "2024-02-29 00:00:00", "2024-02-29 23:59:59")]
    )
