"""Tests for reading responses from the landing directory. The malformed payloads are synthetic."""

import json
import os

from flightlake import schemas
from flightlake.analytics.quality import response_audit
from flightlake.plans.layers import bronze_states, flatten_states
from flightlake.sources.snapshots import parse_responses, scan_responses, scan_snapshots
from tests.comparison import assert_rows_equal, get_single_row
from tests.made_up import START_EPOCH, at, create_df

STATUS_BY_PAYLOAD = {
    None: "failed",
    "": "corrupt",
    " ": "corrupt",
    "null": "corrupt",
    "[]": "corrupt",
    "<html>Service unavailable</html>": "corrupt",
    '{"time": 1, "states": [["a"]': "corrupt",
    '{"states": [["a"]]} and more': "corrupt",
    '{"states": [["a"]]}}': "corrupt",
    '{"states": [["a"]]}, "more": 1': "corrupt",
    "{'states': [['a']]}": "corrupt",
    '[{"states": [["a"]]}]': "corrupt",
    '{"time": "1", "states": []}': "corrupt",
    '{"time": 1.0, "states": []}': "corrupt",
    '{"time": true, "states": []}': "corrupt",
    '{"states": {}}': "corrupt",
    '{"states": ""}': "corrupt",
    '{"states": [["a"], "b"]}': "corrupt",
    '{"states": [["a"], null]}': "corrupt",
    "{}": "empty",
    '{"time": null, "states": null}': "empty",
    '{"time": 1, "states": []}': "empty",
    '{"states": [[]]}': "ok",
    '\n{"extra": {"time": "x"},\n "st\\u0061tes": [["a"]], "time": 99999999999999999999}\n': "ok",
}


def responses(spark, *payloads):
    rows = [
        (response_id, at(0), payload) for response_id, payload in enumerate(payloads)
    ]
    return create_df(spark, schemas.RESPONSES, rows)


def test_every_payload_gets_a_status_and_only_valid_payloads_produce_rows(spark):
    snapshots_df = parse_responses(responses(spark, *STATUS_BY_PAYLOAD))
    assert_rows_equal(
        snapshots_df.select("payload", "status"), STATUS_BY_PAYLOAD.items()
    )
    assert_rows_equal(flatten_states(snapshots_df).select("icao24"), [(None,), ("a",)])


def test_values_map_to_columns_by_position_even_after_null(spark):
    vector = [
        "001234",
        "AAA1    ",
        "Aland",
        5,
        6,
        10.5,
        50.25,
        1000,
        False,
        100,
        90,
        1.5,
    ]
    vector += [None, 1050, "0123", True, 2]
    payload = json.dumps({"time": START_EPOCH + 7, "states": [[*vector, "surplus"]]})
    row = get_single_row(flatten_states(parse_responses(responses(spark, payload))))
    assert row == dict(zip(schemas.STATE_VECTOR.names, vector)) | {
        "server_timestamp": at(7)
    }
    assert (row["longitude"], row["latitude"], row["geo_altitude"]) == (
        10.5,
        50.25,
        1050,
    )


def test_each_file_is_one_response_with_mtime_as_extraction_timestamp(spark, tmp_path):
    (tmp_path / "day").mkdir()
    payloads = {
        "day/a.json": json.dumps({"states": [["a"], ["b"]]}, indent=2),
        "b.json": "{bad",
    }
    for filename, payload in payloads.items():
        (tmp_path / filename).write_text(payload)
        os.utime(tmp_path / filename, (0, START_EPOCH + 60))

    snapshots_df = scan_snapshots(spark, str(tmp_path))
    assert_rows_equal(snapshots_df.select("status"), [("ok",), ("corrupt",)])
    bronze_df = bronze_states(snapshots_df).select("icao24", "extraction_timestamp")
    assert_rows_equal(bronze_df, [("a", at(60)), ("b", at(60))])


def test_jsonl_response_ids_are_independent_of_file_splits(spark, tmp_path):
    lines = [json.dumps({"time": i % 40, "states": [["a"]]}) for i in range(50)]
    (tmp_path / "log.jsonl").write_text("\r\n\n".join(lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "200")

    unsplit_df = scan_responses(spark, str(tmp_path), one_per_line=True)
    assert unsplit_df.select("response_id").distinct().count() == len(lines)
    assert_rows_equal(
        scan_responses(small_split_session, str(tmp_path), one_per_line=True),
        unsplit_df,
    )
    assert response_audit(parse_responses(unsplit_df)).filter("is_repeat").count() == 10
