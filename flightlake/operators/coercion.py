"""Column type coercion. Invalid values become null, and missing columns are skipped."""

from collections.abc import Callable, Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flightlake.functions import quoted
from flightlake.functions.numbers import finite_or_null, numeric_text
from flightlake.functions.text import nullify_tokens
from flightlake.functions.times import (
    format_utc,
    from_epoch,
    parse_utc,
    parse_strict_date,
    utc_date,
)
from flightlake.operators.columns import existing_columns

_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to double, replacing non-finite values with null."""
    return _convert_columns(df, columns, _as_double)


def coerce_boolean(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast numbers and strings such as ``true``, ``no`` and ``1`` to nullable booleans."""
    return _convert_columns(
        df, columns, lambda value, _: value.try_cast("boolean"), unless="boolean"
    )


def coerce_strings(
    df: DataFrame, columns: Iterable[str], null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to string, preserving nulls and replacing ``null_tokens`` with null."""

    def convert(value: Column, kind: str) -> Column:
        return nullify_tokens(
            value if kind == "string" else value.cast("string"), null_tokens
        )

    return _convert_columns(
        df, columns, convert, unless=None if null_tokens else "string"
    )


def coerce_timestamps(
    df: DataFrame,
    columns: Iterable[str],
    to: Literal["timestamp", "date"] = "timestamp",
) -> DataFrame:
    """Convert temporal or ISO string columns to timestamps or dates. The default zone is UTC."""
    return _convert_columns(
        df, columns, {"timestamp": _as_timestamp, "date": _as_date}[to], unless=to
    )


def epoch_to_timestamp(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert epoch seconds to timestamps, leaving existing timestamp columns unchanged."""

    def convert(value: Column, kind: str) -> Column:
        return from_epoch(value if kind == "bigint" else _as_double(value, kind))

    return _convert_columns(df, columns, convert, unless="timestamp")


def format_temporal(
    df: DataFrame, pattern: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Format temporal columns (all by default) as UTC strings using a Spark datetime pattern."""
    if columns is None:
        columns = [name for name, kind in df.dtypes if kind in _TEMPORAL_TYPES]
    return _convert_columns(
        df, columns, lambda value, kind: format_utc(_as_timestamp(value, kind), pattern)
    )


def _convert_columns(
    df: DataFrame,
    columns: Iterable[str],
    convert: Callable[[Column, str], Column],
    unless: str | None = None,
) -> DataFrame:
    """Apply ``convert(column, type_name)`` to each column, skipping those of type ``unless``."""
    dtypes = dict(df.dtypes)
    converted = {
        name: convert(col(quoted(name)), dtypes[name])
        for name in existing_columns(df, columns)
        if dtypes[name] != unless
    }
    return df.withColumns(converted) if converted else df


def _as_double(value: Column, kind: str) -> Column:
    if kind == "string":
        value = numeric_text(value)
    return finite_or_null(value if kind == "double" else value.try_cast("double"))


def _as_timestamp(value: Column, kind: str) -> Column:
    return value if kind == "timestamp" else parse_utc(value.cast("string"))


def _as_date(value: Column, kind: str) -> Column:
    if kind == "timestamp":
        return utc_date(value)
    return (
        value.cast("date")
        if kind in _TEMPORAL_TYPES
        else parse_strict_date(value.cast("string"))
    )
