"""Tests for numeric validation, blank and null-token handling, and JSON value casting."""

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from flightlake import schemas
from flightlake.functions.json_values import cast_json_value
from flightlake.functions.numbers import finite_or_null, numeric_text, percentage
from flightlake.functions.text import is_blank, nullify_tokens
from tests.comparison import assert_expression_results
from tests.made_up import INF, NAN

# Target type -> (compatible JSON with its expected value, incompatible JSON that casts to null).
JSON_CASES = {
    schemas.STRING: (
        {
            '" a\\"\\u00e9 "': ' a"é ',
            '""': "",
            '"true"': "true",
            "7500": "7500",
            "1.5": "1.5",
        }
        | {"7700.0": "7700", "77e2": "7700", "25e-9": "0.000000025"},
        ["true", "[1]", '{"a": 1}', "null", "1e999", "1e30", "1e-30"],
    ),
    schemas.DOUBLE: (
        {"1": 1.0, "-0.25": -0.25, "1e3": 1000.0, '"12.5"': 12.5, '" -1E-2 "': -0.01},
        [
            "true",
            '"NaN"',
            '"Infinity"',
            '"1d"',
            '"n/a"',
            '""',
            "1e999",
            '"1e999"',
            "[1]",
            "null",
        ],
    ),
    schemas.LONG: (
        {
            "7": 7,
            "1709337600.0": 1709337600,
            '"-7.9"': -7,
            "2e3": 2000,
            str(2**63 - 1): 2**63 - 1,
        },
        ["false", str(2**63), "1e30", '"seven"', "null"],
    ),
    schemas.INT: ({str(2**31 - 1): 2**31 - 1, '"0"': 0}, [str(2**31), f'"{2**31}"']),
    schemas.BOOLEAN: (
        {"true": True, "false": False, '"true"': True, '"false"': False},
        ["1", "0", '"yes"', '"unknown"', '""', "[true]", "null"],
    ),
    ArrayType(schemas.INT): (
        {"[]": [], "[2, -1, 2]": [2, -1, 2]},
        [
            '"[1]"',
            "1",
            '[1, "2"]',
            "[1.5]",
            "[null]",
            "[1, null]",
            f"[{2**31}]",
            "[[1]]",
            "null",
        ],
    ),
}


@pytest.mark.parametrize(
    "wanted", JSON_CASES, ids=lambda data_type: data_type.simpleString()
)
def test_cast_json_value_accepts_only_compatible_values(spark, wanted):
    valid_cases, invalid_inputs = JSON_CASES[wanted]
    cast_expr = cast_json_value("parse_json(value)", wanted)
    assert_expression_results(
        spark, "string", cast_expr, valid_cases | dict.fromkeys([*invalid_inputs, None])
    )


def test_cast_json_value_rejects_unsupported_type():
    with pytest.raises(TypeError, match="date"):
        cast_json_value("value", schemas.DATE)


def test_finite_or_null_keeps_only_finite_numbers(spark):
    cases = {0.0: 0.0, -1e308: -1e308} | dict.fromkeys([NAN, INF, -INF, None])
    assert_expression_results(spark, "double", finite_or_null("value"), cases)


def test_numeric_text_rejects_java_literals(spark):
    valid_cases = {text: text for text in ["1", "-.5", "+1.", " 2e-3 "]}
    invalid_cases = dict.fromkeys(["1d", "1f", "0x1p3", "NaN", "1,5", ".", ""])
    assert_expression_results(
        spark, "string", numeric_text("value"), valid_cases | invalid_cases
    )


def test_percentage_is_null_for_zero_or_null_denominator(spark):
    assert_expression_results(
        spark, "int", percentage(lit(1), "value"), {8: 12.5, 0: None, None: None}
    )


def test_is_blank_matches_unicode_whitespace(spark):
    blank_cases = dict.fromkeys(["", " ", "\t\n", "\u00a0\u3000"], True)
    assert_expression_results(
        spark, "string", is_blank("value"), blank_cases | {" a ": False, None: None}
    )


def test_nullify_tokens_requires_exact_match(spark):
    unchanged_cases = {text: text for text in ["NaN", "nan ", "nan1", ""]}
    assert_expression_results(
        spark,
        "string",
        nullify_tokens("value"),
        unchanged_cases | {"nan": None, None: None},
    )
