"""Tests for pipeline idempotency, recovery from interrupted runs, and invalid input."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from flightlake import schemas
from flightlake.errors import EmptyStageError, MissingTableError
from flightlake.plans import audits, loads, maintenance, runs
from flightlake.plans.lake import Lake
from tests.comparison import assert_rows_equal, get_data_file_mtimes
from tests.made_up import (
    DAY,
    HOUR,
    NAN,
    at,
    create_bronze_df,
    create_df,
    registry,
    make_response,
    state,
)

FIRST_BATCH = [
    make_response(1, 0, "a", "a", None),
    make_response(2, 2 * HOUR, "b"),
    (5, at(0), "{cut off"),
]
FIRST_BATCH_STATES = [("a", at(0)), ("a", at(0)), (None, at(0)), ("b", at(2 * HOUR))]
# A replay of the first snapshot with one new aircraft, plus a late-arriving snapshot.
SECOND_BATCH = [make_response(3, 0, "a", None, "c"), make_response(4, HOUR, "a", "a")]
SECOND_BATCH_STATES = [("c", at(0)), ("a", at(HOUR)), ("a", at(HOUR))]


def make_inputs(spark, responses, model="Swift"):
    registry_df = registry(spark, {"icao24": "a", "model": model})
    return create_df(spark, schemas.RESPONSES, responses), registry_df


def assert_all_layers_match(lake: Lake, expected) -> None:
    for table in (lake.bronze_states, lake.silver_states, lake.gold_states):
        assert_rows_equal(table.read().select("icao24", "snapshot_time"), expected)


def get_gold_models(lake: Lake) -> set:
    return {
        row.model for row in lake.gold_states.read().filter("icao24 = 'a'").collect()
    }


@pytest.fixture
def loaded(spark, lake) -> Lake:
    runs.run_pipeline(lake, *make_inputs(spark, FIRST_BATCH))
    return lake


def test_pipeline_is_idempotent(spark, loaded):
    mtimes = get_data_file_mtimes(loaded.bronze_states.path) | get_data_file_mtimes(
        loaded.silver_states.path
    )
    runs.run_pipeline(loaded, *make_inputs(spark, FIRST_BATCH))
    assert_all_layers_match(loaded, FIRST_BATCH_STATES)
    assert (
        get_data_file_mtimes(loaded.bronze_states.path)
        | get_data_file_mtimes(loaded.silver_states.path)
        == mtimes
    )
    assert_rows_equal(loaded.unreadable_responses.read(), [(5, at(0), "corrupt")])


def test_pipeline_skips_loaded_responses_and_unaffected_partitions(spark, loaded):
    for file in get_data_file_mtimes(loaded.bronze_states.path):
        Path(file).write_text("corrupted on purpose")
    responses_df, registry_df = make_inputs(spark, [*FIRST_BATCH, SECOND_BATCH[1]])
    # This sentinel state reaches the lake only if an already loaded response is parsed again.
    payload_col = when(col("response_id") == 4, col("payload"))
    payload_col = payload_col.otherwise(
        make_response(0, HOUR, "parsed again")["payload"]
    )
    runs.run_pipeline(
        loaded, responses_df.withColumn("payload", payload_col), registry_df
    )
    silver_df = loaded.read_hours().select("icao24", "snapshot_time")
    assert_rows_equal(silver_df, FIRST_BATCH_STATES + SECOND_BATCH_STATES[1:])


def test_incremental_run_appends_new_states_and_reenriches_existing_ones(spark, loaded):
    mtimes = get_data_file_mtimes(loaded.silver_states.path)
    report_df = runs.run_incremental(
        loaded, *make_inputs(spark, SECOND_BATCH, model="Heron")
    )
    assert_rows_equal(
        report_df,
        [
            ("2024-02-29-00", 3, 1, 2, 4, 2, 2),
            ("2024-02-29-01", 0, 2, 0, 2, 0, 2),
            ("2024-02-29-02", 1, 0, 0, 1, 0, 0),
        ],
    )
    assert_all_layers_match(loaded, FIRST_BATCH_STATES + SECOND_BATCH_STATES)
    assert get_gold_models(loaded) == {"Heron"}
    assert mtimes.items() <= get_data_file_mtimes(loaded.silver_states.path).items()


def test_incremental_run_reports_counts_on_initial_load(spark, lake):
    report_df = runs.run_incremental(lake, *make_inputs(spark, FIRST_BATCH))
    assert_rows_equal(
        report_df,
        [("2024-02-29-00", 0, 3, 0, 3, 0, 2), ("2024-02-29-02", 0, 1, 0, 1, 0, 0)],
    )


@pytest.mark.parametrize("stage", runs.STAGES[:-1])
def test_rerun_completes_interrupted_run(spark, loaded, stage):
    runs.run_pipeline(
        loaded, *make_inputs(spark, SECOND_BATCH, model="Heron"), stop_after=stage
    )
    assert loaded.gold_states.read().count() == len(FIRST_BATCH_STATES)

    runs.run_pipeline(loaded, *make_inputs(spark, SECOND_BATCH, model="Heron"))
    assert_all_layers_match(loaded, FIRST_BATCH_STATES + SECOND_BATCH_STATES)
    assert get_gold_models(loaded) == {"Heron"}


def test_later_run_processes_bronze_backlog_from_interrupted_run(spark, lake):
    runs.run_pipeline(
        lake, *make_inputs(spark, FIRST_BATCH), stop_after="bronze_states"
    )
    assert not lake.silver_states.exists()
    runs.run_pipeline(lake, *make_inputs(spark, SECOND_BATCH))
    assert_all_layers_match(lake, FIRST_BATCH_STATES + SECOND_BATCH_STATES)


def test_incomplete_silver_partition_is_recomputed(loaded):
    loaded.silver_states.replace_partitions(
        loaded.silver_states.read().filter("icao24 IS NULL")
    )
    loads.refine_states(loaded)
    assert_all_layers_match(loaded, FIRST_BATCH_STATES)


def test_recomputing_partition_preserves_states_written_directly_to_silver(
    spark, loaded
):
    loads.load_silver_states(loaded, create_bronze_df(spark, [state("outside")]))
    maintenance.apply_corrections(
        loaded, create_bronze_df(spark, [state("a", velocity=1.0)])
    )
    loads.refine_states(loaded)
    first_hour_df = loaded.read_hours(last="2024-02-29-00").select("icao24", "velocity")
    assert_rows_equal(
        first_hour_df, [("a", 1.0), ("a", 1.0), (None, None), ("outside", None)]
    )


def test_bulk_run_does_not_deduplicate(spark, loaded):
    runs.run_compact(loaded, *make_inputs(spark, FIRST_BATCH))
    assert_all_layers_match(loaded, FIRST_BATCH_STATES * 2)
    assert_rows_equal(loaded.read_export("parquet"), loaded.gold_states.read())
    assert loaded.read_export("csv").count() == 2 * len(FIRST_BATCH_STATES)


def test_empty_registry_fails_before_any_write(spark, loaded, tmp_path):
    mtimes = get_data_file_mtimes(str(tmp_path))
    with pytest.raises(EmptyStageError, match="registry"):
        runs.run_pipeline(loaded, make_inputs(spark, SECOND_BATCH)[0], registry(spark))
    assert get_data_file_mtimes(str(tmp_path)) == mtimes


def test_empty_stage_leaves_silver_and_gold_unchanged(spark, loaded):
    mtimes = get_data_file_mtimes(loaded.silver_root) | get_data_file_mtimes(
        loaded.gold_root
    )
    empty_responses_df = create_df(
        spark, schemas.RESPONSES, [make_response(9, 0), (10, at(0), None)]
    )
    with pytest.raises(EmptyStageError):
        runs.run_pipeline(loaded, empty_responses_df, registry(spark, {"icao24": None}))
    assert (
        get_data_file_mtimes(loaded.silver_root)
        | get_data_file_mtimes(loaded.gold_root)
        == mtimes
    )


def test_gold_requires_both_silver_tables(spark, lake):
    with pytest.raises(MissingTableError):
        lake.read_hours()
    loads.load_silver_states(lake, create_bronze_df(spark, [state()]))
    with pytest.raises(MissingTableError):
        loads.rebuild_gold(lake)
    lake.silver_aircraft.replace(create_df(spark, schemas.SILVER_AIRCRAFT))
    with pytest.raises(EmptyStageError):
        loads.rebuild_gold(lake)


def test_reads_prune_partitions_outside_hour_range(spark, lake):
    loads.load_silver_states(
        lake, create_bronze_df(spark, [state(str(n), n * HOUR) for n in (0, 1, 3, 4)])
    )
    (first_file,) = get_data_file_mtimes(
        f"{lake.silver_states.path}/snapshot_hour=2024-02-29-00"
    )
    Path(first_file).write_text("corrupted on purpose")

    assert_rows_equal(
        lake.read_hours("2024-02-29-01", "2024-02-29-03").select("icao24"), zip("13")
    )
    assert_rows_equal(
        lake.read_hours(first="2024-02-29-02").select("icao24"), zip("34")
    )
    assert_rows_equal(lake.read_hours(last="2024-02-28-23"), [])
    assert_rows_equal(lake.read_latest().select("icao24"), zip("4"))


def test_unnamed_columns_are_mapped_by_position_only_if_all_are_present(spark, lake):
    named_df = create_bronze_df(spark, [state(geo_altitude=1_050.0, squawk="0123")])
    unnamed_df = named_df.toDF(*map(str, range(17)), *schemas.STATE_TIMESTAMP_FIELDS)
    with pytest.raises(ValueError, match="expected 17"):
        loads.load_bronze_states(lake, unnamed_df.drop("12"))
    loads.load_bronze_states(lake, unnamed_df)
    assert_rows_equal(lake.bronze_states.read().select(*named_df.columns), named_df)


def test_history_import_is_idempotent(spark, lake):
    history_df = create_bronze_df(spark, [state("a"), state("a"), state(None)])
    for _ in range(2):
        loads.load_bronze_history(lake, history_df)
    assert lake.bronze_states.read().count() == 3


def test_corrections_upsert_only_affected_silver_partitions(spark, loaded):
    unaffected_path = f"{loaded.silver_states.path}/snapshot_hour=2024-02-29-02"
    mtimes = get_data_file_mtimes(unaffected_path)
    ambiguous_rows = [state(None, velocity=2.0), state(None, velocity=3.0)]
    backfill_df = create_bronze_df(
        spark, [state("a", velocity=1.0), state("d", velocity=4.0), *ambiguous_rows]
    )
    for _ in range(2):
        maintenance.apply_corrections(loaded, backfill_df)
    loads.refine_states(loaded)

    expected = [("a", 1.0), ("a", 1.0), ("d", 4.0), (None, None), ("b", None)]
    assert_rows_equal(loaded.read_hours().select("icao24", "velocity"), expected)
    assert_rows_equal(
        loaded.ambiguous_states.read(), create_bronze_df(spark, ambiguous_rows)
    )
    assert get_data_file_mtimes(unaffected_path) == mtimes


def test_reconciliation_flags_corrected_position_until_gold_is_rebuilt(spark, loaded):
    correction = state("b", 2 * HOUR, latitude=1.0, longitude=NAN)
    maintenance.apply_corrections(loaded, create_bronze_df(spark, [correction]))
    for run_stage in (loads.refine_states, loads.rebuild_gold):
        expected = [("2024-02-29-00", 3, 3, 3, True), ("2024-02-29-02", 1, 1, 1, False)]
        assert_rows_equal(audits.reconcile(loaded), expected)
        run_stage(loaded)
    assert audits.reconcile(loaded).filter("NOT in_step").isEmpty()


def test_compaction_rewrites_only_fragmented_partitions_and_keeps_silver_in_sync(
    spark, lake
):
    for rows in ([state("a"), state("b", HOUR)], [state("a")], [state("c")]):
        loads.load_bronze_states(lake, create_bronze_df(spark, rows))
    loads.refine_states(lake)
    bronze_before = lake.bronze_states.read().toArrow()
    silver_mtimes = get_data_file_mtimes(lake.silver_states.path)

    assert maintenance.compact(lake.bronze_states, small_file_bytes=1) == []
    assert maintenance.compact(lake.bronze_states) == ["2024-02-29-00"]
    assert len(get_data_file_mtimes(lake.bronze_states.path)) == 2
    assert_rows_equal(lake.bronze_states.read(), bronze_before)
    loads.refine_states(lake)
    assert get_data_file_mtimes(lake.silver_states.path) == silver_mtimes


def test_prune_registry_drops_uninformative_columns_and_preserves_order(spark, lake):
    entries = [
        {"icao24": key, "owner": key, "model": key, "adsb": "true"} for key in "ab"
    ]
    target = lake.silver_table("pruned")
    maintenance.prune_registry(
        registry(spark, *entries), target, protect=["icao24", "built"]
    )
    assert target.read().columns == ["icao24", "model", "owner", "built"]


def test_gold_is_rebuilt_only_if_registry_update_changes_its_values(spark, loaded):
    def update_and_refresh(**fields):
        row = {"update_id": 1, "changed_at": at(0), "icao24": "a"} | fields
        maintenance.update_registry(
            loaded, create_df(spark, schemas.REGISTRY_UPDATES, [row])
        )
        return maintenance.refresh_gold(loaded)

    silver_mtimes = get_data_file_mtimes(loaded.silver_states.path)
    gold_mtimes = get_data_file_mtimes(loaded.gold_states.path)
    assert_rows_equal(update_and_refresh(model="Swift"), [])
    assert get_data_file_mtimes(loaded.gold_states.path) == gold_mtimes

    assert_rows_equal(
        update_and_refresh(model="Heron", owner="Acme"),
        [("a", 2, "Swift", "Heron", None, "Acme")],
    )
    assert get_gold_models(loaded) == {"Heron"}
    assert get_data_file_mtimes(loaded.silver_states.path) == silver_mtimes

    update_and_refresh(model="Heron", owner="Acme", registration="R-2")
    assert loaded.gold_states.read().columns == list(schemas.GOLD_LAYOUTS["all"])
    assert loaded.gold_states.read().filter("registration = 'R-2'").count() == 2


def set_registry_models(lake: Lake, **models: str) -> None:
    entries = [{"icao24": icao24, "model": model} for icao24, model in models.items()]
    lake.silver_aircraft.replace(
        create_df(lake.spark, schemas.SILVER_AIRCRAFT, entries)
    )


@pytest.mark.parametrize("layout", schemas.GOLD_LAYOUTS)
def test_refresh_rewrites_only_partitions_with_changed_aircraft(spark, lake, layout):
    history = [
        state("a"),
        state("b"),
        state("b", DAY),
        state("c", 2 * DAY),
        state("d", 3 * DAY),
    ]
    loads.load_silver_states(lake, create_bronze_df(spark, history))
    set_registry_models(lake, a="Swift", b="Swift", c="Swift")
    loads.rebuild_gold(lake, layout)
    unaffected_mtimes = get_data_file_mtimes(
        f"{lake.gold_states.path}/snapshot_date=2024-03-01"
    )

    set_registry_models(lake, a="Heron", b="Swift", d="Heron")
    assert_rows_equal(maintenance.refresh_gold(lake).select("icao24"), zip("acd"))
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items()
        <= get_data_file_mtimes(lake.gold_states.path).items()
    )
    refreshed = lake.gold_states.read().toArrow()
    assert refreshed.column_names == list(schemas.GOLD_LAYOUTS[layout])
    loads.rebuild_gold(lake, layout)
    assert_rows_equal(refreshed, lake.gold_states.read())


def test_refresh_recovers_from_rebuild_that_failed_before_saving_gold_aircraft(
    loaded, monkeypatch
):
    set_registry_models(loaded, a="Heron")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(type(loaded.gold_aircraft), "replace", lambda *_: 1 / 0)
        loads.rebuild_gold(loaded)
    set_registry_models(loaded, a="Swift")
    assert_rows_equal(
        maintenance.refresh_gold(loaded), [("a", 2, "Heron", "Swift", None, None)]
    )
    assert get_gold_models(loaded) == {"Swift"}


def test_rebuild_clears_gold_partitions_missing_from_silver(spark, loaded):
    loads.load_silver_states(loaded, create_bronze_df(spark, [state("z", DAY)]))
    loaded.silver_states.rewrite(loaded.silver_states.read().filter("icao24 = 'z'"))
    loads.rebuild_gold(loaded, "compact")
    assert loaded.gold_states.read().columns == list(schemas.GOLD_LAYOUTS["compact"])
    assert_rows_equal(loaded.gold_states.read().select("icao24"), zip("z"))
