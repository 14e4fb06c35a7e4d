"""Table exports for external tools. Each export overwrites the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType, BooleanType, NumericType, StructType

from flightlake.functions import quoted
from flightlake.schemas import STRING, build_schema
from flightlake.sources.tables import write_overwrite

# RFC 4180 quoting. Spark's defaults would escape with a backslash and trim padded call signs.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def export_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a directory of CSV files with headers, UTC timestamps and nested values as JSON."""
    json_columns = {
        field.name: to_json(quoted(field.name))
        for field in df.schema
        if not isinstance(field.dataType, AtomicType)
    }
    writer = (
        df.withColumns(json_columns)
        .write.mode("overwrite")
        .options(**_CSV_DIALECT, **_CSV_TIME_OPTIONS)
    )
    writer.csv(path, compression=compression)


def read_csv_export(
    spark: SparkSession, path: str, source_schema: StructType
) -> DataFrame:
    """Read a CSV export, given the schema of the exported table.

    Numeric and boolean columns keep their types; all others are read as strings. CSV cannot
    distinguish nulls from empty strings, so both are read as null.
    """
    preserved_types = (NumericType, BooleanType)
    string_columns = {
        field.name: STRING
        for field in source_schema
        if not isinstance(field.dataType, preserved_types)
    }
    read_schema = build_schema(source_schema, **string_columns)
    reader = spark.read.schema(read_schema).options(**_CSV_DIALECT)
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def export_parquet(df: DataFrame, path: str) -> None:
    """Write a directory of Parquet files, preserving all types and values."""
    write_overwrite(df, path)
