"""Scalability checks on physical plans: column pruning, predicate pushdown, shuffles, and joins."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from flightlake.plans import layers
from flightlake.queries import inputs
from flightlake.queries.catalog import all_queries
from flightlake.sources import storage
from flightlake.sources.raw import raw_path, read_raw
from flightlake.sources.snapshots import scan_snapshots


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def get_scanned_columns(df: DataFrame) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct(.*)", get_explain_output(df, "formatted"))
    return set(re.findall(r"[<,](\w+):", "".join(schemas)))


@pytest.fixture(autouse=True)
def whole_lineage(spark, monkeypatch) -> None:
    """Disable checkpointing, which would truncate lineage and hide upstream operators from the plan."""
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    monkeypatch.setattr(storage, "_split_by_size", lambda df: df)


@pytest.fixture
def query(spark, odd_dir):
    return lambda name: all_queries()[name](spark, odd_dir)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_models", {"icao24", "row_no", "model"}),
        ("top_countries", {"origin_country"}),
        ("velocity_quartiles", {"velocity"}),
        ("key_coverage", {"icao24"}),
        (
            "traffic_summary",
            {"origin_country", "on_ground", "velocity", "baro_altitude"},
        ),
    ],
)
def test_report_prunes_unused_columns(query, name, columns):
    assert get_scanned_columns(query(name)) == columns


@pytest.mark.parametrize(
    "name",
    ["traffic_summary", "states_null_profile", "flag_values", "state_field_rejects"],
)
def test_multi_column_report_uses_single_scan(query, name):
    assert get_explain_output(query(name)).count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("speed_altitude_points", "GreaterThan(velocity,0.0)"),
        ("position_density_grid", "LessThanOrEqual(latitude,90.0)"),
        ("flight_legs", "Not(EqualTo(on_ground,true))"),
        ("latest_snapshot", "GreaterThanOrEqual(server_timestamp,"),
    ],
)
def test_filters_are_pushed_down_to_scan(query, name, condition):
    assert condition in get_explain_output(query(name), "formatted")


def test_silver_states_requires_no_shuffle(spark, odd_dir):
    bronze_df = read_raw(spark, odd_dir, "state_vectors")
    assert "Exchange" not in get_explain_output(layers.silver_states(bronze_df))


def test_each_payload_is_parsed_once(spark, odd_dir):
    bronze_df = layers.bronze_states(
        scan_snapshots(spark, raw_path(odd_dir, "snapshot_responses"))
    )
    assert get_explain_output(bronze_df, "formatted").count("from_json(") == 1


def test_gold_broadcasts_small_registry_without_shuffling_states(spark, odd_dir):
    aircraft_df = inputs.lake_with_registry(spark, odd_dir).silver_aircraft.read()
    silver_df = layers.silver_states(read_raw(spark, odd_dir, "state_vectors"))
    plan = get_explain_output(layers.gold_states(silver_df, aircraft_df))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["top_models", "position_map_sample", "top_countries_by_hour"]
)
def test_window_group_limit_is_applied_before_shuffle(query, name):
    assert re.search(r"WindowGroupLimit .*Partial", get_explain_output(query(name)))


@pytest.mark.parametrize(
    "name",
    [
        "close_encounters",
        "flight_legs",
        "hourly_traffic_forecast",
        "manufacturer_model_profile",
        "registry_duplicate_rows",
        "snapshot_response_audit",
        "snapshot_turnover",
        "states_as_of_registry",
        "track_anomaly_scores",
        "velocity_histogram",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(large_spark, odd_dir, name):
    plan = get_explain_output(all_queries()[name](large_spark, odd_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
