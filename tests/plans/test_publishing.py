"""Tests for quarantine, retention and dashboard publishing on reruns, interruptions and new data."""

import pytest

from flightlake import schemas
from flightlake.plans import layers, loads, quarantine, retention
from flightlake.plans.dashboard import Dashboard
from flightlake.queries import publishing
from flightlake.queries.sql_text import with_shared_ctes
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_file_mtimes,
    collect_sorted_rows,
)
from tests.made_up import HOUR, at, create_bronze_df, create_df, state


def test_validation_is_idempotent_and_removes_corrected_states_from_quarantine(
    spark, lake
):
    def validate(*rows: dict) -> None:
        quarantine.validate_states(
            lake, layers.silver_states(create_bronze_df(spark, rows))
        )

    for _ in range(2):
        validate(
            state(),
            state(velocity=-1.0),
            state("ABC", HOUR, latitude=1.0, squawk="7780"),
        )
    failed_checks_df = quarantine.quarantine_table(lake).read().select("failed_checks")
    assert_rows_equal(failed_checks_df, [("speed",), ("address,position,squawk",)])

    validate(state(), state(velocity=1.0))
    assert_rows_equal(
        quarantine.accepted_table(lake).read().select("velocity"), [(None,), (1.0,)]
    )
    assert_rows_equal(
        quarantine.quarantine_table(lake).read().select("icao24"), [("ABC",)]
    )


def test_retention_is_resumable_idempotent_and_preserves_late_data(
    spark, lake, tmp_path
):
    def load_states(*observations: tuple) -> list[tuple]:
        loads.load_bronze_states(
            lake,
            create_bronze_df(
                spark, [state(*observation) for observation in observations]
            ),
        )
        loads.refine_pending(lake)
        return [(address, at(seconds)) for address, seconds in observations]

    def assert_tables(
        expected_silver: list[tuple], expected_archive: list[tuple]
    ) -> None:
        for table, expected in (
            (lake.silver_states, expected_silver),
            (retention.archive_table(lake), expected_archive),
        ):
            assert_rows_equal(table.read().select("icao24", "snapshot_time"), expected)

    rows = load_states(
        ("a", 0),
        (None, 0),
        ("a", 60),
        ("a", 60),
        (None, 9),
        ("a", HOUR),
        ("a", HOUR + 1),
    )
    recent_partition_mtimes = get_data_file_mtimes(
        f"{lake.silver_states.path}/snapshot_hour=2024-02-29-01"
    )
    retention.archive_hours(lake, ["2024-02-29-00"])
    retention.apply_retention(lake, "2024-02-29-01")
    assert_tables(rows[2:], rows[:5])

    mtimes_before = get_data_file_mtimes(str(tmp_path))
    retention.apply_retention(lake, "2024-02-29-01")
    assert (
        get_data_file_mtimes(str(tmp_path)) == mtimes_before
        and recent_partition_mtimes.items() <= mtimes_before.items()
    )

    late_rows = [*load_states(("a", 30)), ("a", at(40))]
    loads.load_silver_states(lake, create_bronze_df(spark, [state("a", 40)]))
    retention.apply_retention(lake, "2024-02-29-01")
    assert_tables(rows[2:], rows[:5] + late_rows)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_star_schema_matches_hourly_facts_and_has_unique_surrogate_keys(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    star_df = publishing.dashboard_star_schema(spark, data_dir)
    reference_sql = with_shared_ctes(publishing.HOURLY_FACTS_SQL)
    assert_matches_sql(
        star_df.drop("aircraft_key", "country_key"), reference_sql, data_dir
    )
    arrow_table = star_df.toArrow()
    for key_columns in (["aircraft_key", "icao24"], ["country_key", "origin_country"]):
        surrogate_keys, natural_keys = zip(
            *set(collect_sorted_rows(arrow_table.select(key_columns)))
        )
        assert None not in surrogate_keys and len(surrogate_keys) == len(
            set(surrogate_keys)
        ) == len(set(natural_keys))


def test_surrogate_keys_are_stable_when_gold_is_republished(spark, lake):
    def publish(model: str, *addresses: str | None) -> dict:
        loads.load_silver_states(lake, create_bronze_df(spark, map(state, addresses)))
        aircraft_row = {"icao24": "m", "model": model}
        lake.silver_aircraft.replace(
            create_df(spark, schemas.SILVER_AIRCRAFT, [aircraft_row])
        )
        loads.rebuild_gold(lake, "compact")
        Dashboard(lake).publish()
        return {row.icao24: row for row in Dashboard(lake).read().collect()}

    initial_rows = publish("Swift", "m", None)
    updated_rows = publish("Heron", "a", "m", "z")
    assert all(
        updated_rows[address].aircraft_key == row.aircraft_key
        for address, row in initial_rows.items()
    )
    assert len({row.aircraft_key for row in updated_rows.values()}) == 4
    assert (updated_rows["m"].model, updated_rows["m"].n_rows) == ("Heron", 2)
