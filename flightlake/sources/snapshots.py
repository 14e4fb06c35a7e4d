"""Position service responses: ``{"time": epoch seconds, "states": [[17 values], ...]}``.

A *response* is a raw landed record (``schemas.RESPONSES``); a *snapshot* is a parsed response.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from flightlake.functions.json_values import is_integer_value, is_null_value
from flightlake.functions.times import from_epoch
from flightlake.schemas import RESPONSES
from flightlake.sources.layout import spread

# The JSON parser stops after the first value and ignores trailing content. To detect it, parse the
# payload as the first element of an array and check that a sentinel immediately follows.
_BEFORE_PAYLOAD = '{"pair":['
_AFTER_PAYLOAD = ',{"time":"end mark"}]}'
_WRAPPED_PAYLOAD_SCHEMA = (
    "pair ARRAY<STRUCT<time: VARIANT, states: ARRAY<ARRAY<VARIANT>>>>, misfit STRING"
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "misfit"}


def scan_responses(
    spark: SparkSession, path: str, *, one_per_line: bool = False
) -> DataFrame:
    """Read responses from a table (a path ending in ``.parquet``) or a landing directory.

    Each landed file is one response unless ``one_per_line`` is set. In that case, duplicate lines
    within a file are numbered so that each gets a unique ID regardless of how the file is split.
    """
    if is_table(path):
        return spark.read.schema(RESPONSES).parquet(path)
    text_df = spark.read.text(
        path, wholetext=not one_per_line, recursiveFileLookup=True
    )
    responses_df = texts_as_responses(text_df, one_per_line=one_per_line)
    if not one_per_line:
        return responses_df
    duplicate_index = (
        row_number().over(Window.partitionBy("response_id").orderBy("fetched_at")) - 1
    )
    return responses_df.withColumn(
        "response_id", col("response_id").bitwiseXOR(duplicate_index)
    )


def scan_snapshots(
    spark: SparkSession, path: str, *, one_per_line: bool = False
) -> DataFrame:
    """Read and parse responses from a table or a landing directory; see ``parse_responses``."""
    return parse_responses(scan_responses(spark, path, one_per_line=one_per_line))


def is_table(path: str) -> bool:
    """Return whether an input path refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def texts_as_responses(text_df: DataFrame, *, one_per_line: bool = False) -> DataFrame:
    """Convert a text file scan to responses, skipping empty lines if ``one_per_line`` is set.

    The ID is a hash of the file path and payload, so duplicate lines within a file share an ID.
    The fetch time is the file's modification time. Reloading a file therefore gives the same rows.
    """
    return (text_df.filter("value != ''") if one_per_line else text_df).select(
        xxhash64("_metadata.file_path", "value").alias("response_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("payload"),
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add ``status``, ``server_timestamp`` and ``states`` columns without failing on bad payloads.

    The status is ``failed`` if the payload is null, and ``corrupt`` unless it is a JSON object with
    an integer ``time`` and an array of arrays in ``states``, either of which may be null or absent.
    Valid payloads are ``ok`` if they contain a state vector and ``empty`` otherwise. The values in
    ``states`` keep their JSON types.
    """
    wrapped_payload = concat(lit(_BEFORE_PAYLOAD), "payload", lit(_AFTER_PAYLOAD))
    body = get("parsed.pair", 0)
    sentinel = get("parsed.pair", 1)
    time, states = body["time"], body["states"]
    is_valid = (
        col("parsed.misfit").isNull()
        & (sentinel["time"].try_cast("string") == "end mark")
        & body.isNotNull()
        & (is_null_value(time) | is_integer_value(time))
        & (states.isNull() | forall(states, isnotnull))
    )
    status = (
        when(col("payload").isNull(), "failed")
        .when(col("readable") & (array_size(states) > 0), "ok")
        .when(col("readable"), "empty")
        .otherwise("corrupt")
    )
    return (
        spread(responses_df, "response_id")
        .withColumn(
            "parsed", from_json(wrapped_payload, _WRAPPED_PAYLOAD_SCHEMA, _JSON_OPTIONS)
        )
        .withColumn("readable", is_valid)
        .select(
            *responses_df.columns,
            status.alias("status"),
            when(col("readable"), from_epoch(time.try_cast("bigint"))).alias(
                "server_timestamp"
            ),
            when(col("readable"), states).alias("states"),
        )
    )
