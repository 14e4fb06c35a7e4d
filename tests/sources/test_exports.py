"""Round-trip tests for exports, using both Spark and non-Spark readers."""

import csv
from datetime import date

from flightlake.sources.exports import export_csv, export_parquet, read_csv_export
from flightlake.sources.tables import read_table
from tests.comparison import assert_rows_equal, get_data_file_mtimes
from tests.made_up import at, create_df

TEXTS = [
    "001234",
    " padded  ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
]
TEXTS += [
    "a\r\nb",
    "cr\r",
    "\n",
    " ",
    "\t",
    "#hash",
    "null",
    "\\N",
    "Côte d’Ivoire 😀",
    "text",
]
TEXTS += ["\0", "a\0b", "\ufeffmark", "\uffff", "\u2028", "x" * 100_000]
ROWS = [(text, 0.1 + 0.2 * i, i % 2 == 0, text) for i, text in enumerate(TEXTS)]
SCHEMA = "text string, number double, flag boolean, last string"


def csv_rows(export_dir: str) -> list[dict]:
    rows = []
    for path in get_data_file_mtimes(export_dir):
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    df = create_df(spark, SCHEMA, ROWS)
    export_csv(df, str(tmp_path))
    assert_rows_equal(read_csv_export(spark, str(tmp_path), df.schema), ROWS)
    stdlib_rows = [
        (row["text"], float(row["number"])) for row in csv_rows(str(tmp_path))
    ]
    assert sorted(stdlib_rows) == sorted(row[:2] for row in ROWS)


def test_csv_reads_nulls_and_empty_strings_as_null(spark, tmp_path):
    df = create_df(spark, SCHEMA, [("", None, None, ""), (None, None, None, None)])
    export_csv(df, str(tmp_path))
    assert_rows_equal(
        read_csv_export(spark, str(tmp_path), df.schema), [(None,) * 4] * 2
    )


def test_csv_writes_timestamps_in_utc_and_arrays_as_json(spark, tmp_path):
    row = (at(61), date(1998, 3, 1), [1, 2])
    export_csv(
        create_df(spark, "time timestamp, day date, list array<int>", [row]),
        str(tmp_path),
    )
    expected = {"time": "2024-02-29 00:01:01", "day": "1998-03-01", "list": "[1,2]"}
    assert csv_rows(str(tmp_path)) == [expected]


def test_export_overwrites_previous_output(spark, tmp_path):
    df = create_df(spark, SCHEMA, [*ROWS[:3], ("", None, None, None)])
    for _ in range(2):
        export_csv(df, str(tmp_path / "csv"))
        export_parquet(df, str(tmp_path / "parquet"))
    assert len(csv_rows(str(tmp_path / "csv"))) == 4
    assert_rows_equal(read_table(spark, str(tmp_path / "parquet")), df)
