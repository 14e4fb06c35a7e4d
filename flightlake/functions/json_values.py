"""Strict casts for JSON values stored as ``VARIANT``.

A plain cast is too permissive: it coerces ``true`` to 1, 7 to ``true`` and an array to a string.
These casts return null unless the value's JSON type is compatible with the target type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, is_variant_null, schema_of_variant
from pyspark.sql.types import DataType

from flightlake.functions.numbers import DECIMAL_NOTATION

_INTEGER_CAST_SQL = """
    CASE WHEN {is_plain_number} THEN {cast}
         WHEN {spells_number} THEN try_cast({decimal} AS {type})
    END"""

# Numbers are normalized to plain decimal notation: 7700, 7700.0 and 77e2 all become "7700".
# Values too large or too small for DECIMAL(38, 18) become null.
_STRING_CAST_SQL = """
    CASE WHEN {kind} = 'STRING' OR {is_plain_number} THEN {text}
         WHEN {kind} = 'DOUBLE' AND {decimal} = try_cast({text} AS DOUBLE)
             THEN string(cast({decimal} AS VARIANT))
    END"""

# SQL cast template per target type. The common case comes first because variant casts are slow.
_CAST_RULES = {
    "string": _STRING_CAST_SQL,
    "double": """
        CASE WHEN {is_plain_number} THEN {cast}
             WHEN {spells_number} AND abs({cast}) < double('infinity') THEN {cast}
        END""",
    "int": _INTEGER_CAST_SQL,
    "bigint": _INTEGER_CAST_SQL,
    "boolean": "CASE {text} WHEN 'false' THEN false WHEN 'true' THEN true END",
    "array<int>": """
        CASE WHEN {kind} NOT IN ('ARRAY<BIGINT>', 'ARRAY<VOID>') THEN NULL
             WHEN array_compact({cast}) = {cast} THEN {cast}
        END""",
}


def cast_json_value(value_sql: str, target_type: DataType) -> Column:
    """Cast a JSON value, given as a SQL expression, to ``target_type``; null if incompatible."""
    type_name = target_type.simpleString()
    if type_name not in _CAST_RULES:
        raise TypeError(f"JSON values cannot be read as {type_name}")
    type_sql = f"schema_of_variant({value_sql})"
    text_sql = f"try_cast({value_sql} AS STRING)"
    return expr(
        _CAST_RULES[type_name].format(
            kind=type_sql,
            text=text_sql,
            type=type_name,
            cast=f"try_cast({value_sql} AS {type_name})",
            decimal=f"try_cast({text_sql} AS DECIMAL(38, 18))",
            is_plain_number=f"(startswith({type_sql}, 'DECIMAL') OR {type_sql} = 'BIGINT')",
            spells_number=f"{text_sql} RLIKE r'{DECIMAL_NOTATION}'",
        )
    )


def is_null_value(value: Column) -> Column:
    """Check whether a value is JSON ``null`` or missing (SQL NULL)."""
    return value.isNull() | is_variant_null(value)


def is_integer_value(value: Column) -> Column:
    """Check whether a JSON value is an integer, including those outside the BIGINT range."""
    variant_type = schema_of_variant(value)
    exceeds_bigint = F.abs(value.try_cast("double")) >= 2.0**63
    return (variant_type == "BIGINT") | (
        variant_type.startswith("DECIMAL")
        & variant_type.endswith(",0)")
        & exceeds_bigint
    )
