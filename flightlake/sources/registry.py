"""Readers for aircraft registry downloads, stored as CSV files or as a table of CSV records.

Every field is read as a string: schema inference would turn the addresses ``001234`` and ``12e345``
into numbers. ``record_no`` preserves source order, which is used to deduplicate entries by address.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from flightlake.errors import KeyConstraintError
from flightlake.operators.columns import normalize_names
from flightlake.schemas import ADDRESS, REGISTRY_FIELDS, REGISTRY_RECORDS
from flightlake.sources.csv_records import (
    FIELD_PATTERN,
    RECORD_PATTERN,
    scan_csv_records,
)
from flightlake.sources.layout import spread
from flightlake.sources.snapshots import is_table
from flightlake.sources.storage import materialize

_HEADER_PATTERN = rf'(?i)\A(?:{ADDRESS}|"{ADDRESS}")(?:,|\z)'


def scan_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry from a table of records (a path ending in ``.parquet``) or CSV files."""
    if is_table(path):
        return parse_registry_records(spark.read.schema(REGISTRY_RECORDS).parquet(path))
    return scan_registry_csv(spark, path)


def scan_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files and normalize their header names. Only the address column is required.

    Returns the same rows as the equivalent table of records, numbered in file path order.
    """
    field_names = normalize_names(
        spark.read.csv(path, header=True, escape='"'), "snake"
    ).columns
    if ADDRESS not in field_names:
        raise KeyConstraintError(f"the registry at {path} has no {ADDRESS} column")
    parsed_df = parse_registry_records(
        materialize(scan_csv_records(spark, path)), field_names
    )
    return parsed_df.filter(~lower(ADDRESS).eqNullSafe(ADDRESS))


def parse_registry_records(
    records_df: DataFrame, field_names: Sequence[str] = REGISTRY_FIELDS
) -> DataFrame:
    """Parse each CSV record into a row, mapping its values to ``field_names`` by position.

    Headers, empty records and records with malformed quoting are dropped. Empty and missing fields
    become null, extra fields are ignored, and whitespace is preserved.
    """
    record_text = col("record_text")
    is_data_record = (
        (record_text != "")
        & ~record_text.rlike(_HEADER_PATTERN)
        & record_text.rlike(RECORD_PATTERN)
    )
    # Filter with explode: predicate pushdown would move a plain filter, and with it half of the
    # work, ahead of the repartition.
    parsed_fields = explode(when(is_data_record, array(_fields(record_text))))
    return (
        spread(records_df, "record_no")
        .select("record_no", parsed_fields.alias("fields"))
        .selectExpr(
            "record_no", *[f"get(fields, {index})" for index in range(len(field_names))]
        )
        .toDF("record_no", *field_names)
    )


def header_names(records_df: DataFrame) -> DataFrame:
    """Return the distinct column names found in the CSV header records, as ``raw_name``."""
    record_text = col("record_text")
    return (
        records_df.filter(
            record_text.rlike(_HEADER_PATTERN) & record_text.rlike(RECORD_PATTERN)
        )
        .select(explode(_fields(record_text)).alias("raw_name"))
        .dropna()
        .distinct()
    )


def _fields(record: Column) -> Column:
    """Split a well-formed record into fields.

    Avoids ``from_csv``, which treats some rare characters as special.
    """
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
