"""Split CSV files into records using multiple tasks per file, tolerating malformed quoting.

Records may span lines. Spark's multiline reader needs one task per file, and an unclosed quote
consumes the records that follow it. Here, a line with an open quote starts a multiline record only
if the following lines validly continue and close that quote. Otherwise the line becomes its own
record, to be rejected as malformed, and parsing resumes on the next line.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    expr,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from flightlake.sources.storage import materialize

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent a stack overflow in the regex engine on very long fields.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def scan_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records as ``record_no`` (first line number) and ``record_text`` (no line terminator).

    Lines are numbered from 1 across all files, in path order.
    """
    lines_df = _scan_numbered_lines(spark, path)
    split_window = Window.partitionBy("split").orderBy(
        "line_no", asc_nulls_last("span")
    )
    latest_span = last("span", ignorenulls=True).over(split_window)
    record_lines_df = (
        lines_df.unionByName(
            _multiline_record_spans(lines_df), allowMissingColumns=True
        )
        .withColumn("span", latest_span)
        .filter("line IS NOT NULL")
        .withColumn("record_no", expr("if(line_no <= span.last, span.first, line_no)"))
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    record_text = _strip_carriage_return(array_join(sorted_lines, "\n"))
    return record_lines_df.groupBy("record_no").agg(record_text.alias("record_text"))


def _strip_carriage_return(text: Column | str) -> Column:
    return regexp_replace(text, r"\r\z", "")


def _scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its global ``line_no``, ``file`` index and input ``split`` index."""
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("row"),
            col("value").alias("line"),
        )
    )
    # The unpartitioned windows process only one row per input split planned by the scan.
    global_window = Window.orderBy("path", "start")
    split_sizes_df = lines_df.groupBy("path", "start").agg(
        count("*").alias("n"), F.max("row").alias("end")
    )
    splits_df = split_sizes_df.select(
        "path",
        "start",
        dense_rank().over(Window.orderBy("path")).alias("file"),
        row_number().over(global_window).alias("split"),
        (F.sum("n").over(global_window) - col("end")).alias("shift"),
    )
    joined_df = lines_df.join(splits_df, ["path", "start"])
    return joined_df.selectExpr("file", "split", "row + shift AS line_no", "line")


def _multiline_record_spans(lines_df: DataFrame) -> DataFrame:
    """Return the ``span`` of each multiline record, with one row per ``split`` it overlaps.

    The per-file shuffle carries line numbers rather than text, and only for lines that open or
    close a quote and, after each opening line, the next line that cannot be inside a quoted field.
    """

    def is_valid_when_wrapped(prefix: str, suffix: str) -> Column:
        return concat(lit(prefix), _strip_carriage_return("line"), lit(suffix)).rlike(
            RECORD_PATTERN
        )

    candidates_df = lines_df.filter(~is_valid_when_wrapped('"', '"')).select(
        "file",
        "split",
        "line_no",
        is_valid_when_wrapped("", '"').alias("opens"),
        is_valid_when_wrapped('"', "").alias("closes"),
    )
    split_window, file_window = (
        Window.partitionBy(key).orderBy("line_no") for key in ("split", "file")
    )
    boundaries_df = (
        candidates_df.withColumn("after_open", lag("opens", 1, True).over(split_window))
        .filter("opens OR closes OR after_open")
        .withColumn(
            "next", lead(struct("split", "line_no", "closes")).over(file_window)
        )
        .withColumn("joins", expr("opens AND next.closes IS TRUE"))
        .withColumn("place", row_number().over(file_window))
    )
    # A line that closes one record cannot open the next, so keep every other span in a run of
    # consecutive candidates.
    run_start = F.max(when(~col("joins"), col("place")).otherwise(0)).over(file_window)
    return (
        boundaries_df.withColumn("holds", (col("place") - run_start) % 2 == 1)
        .filter("holds")
        .selectExpr(
            "explode(sequence(split, next.split)) AS split",
            "line_no",
            "struct(line_no AS first, next.line_no AS last) AS span",
        )
    )
