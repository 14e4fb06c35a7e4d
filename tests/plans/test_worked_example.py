"""End-to-end tests on four small snapshots and a registry, with hand-calculated expected values.

All aircraft and owners are fictional.
"""

import os
from datetime import UTC, date, datetime

import pytest

from flightlake.analytics import quality, traffic
from flightlake.operators import profile
from flightlake.plans import layers, runs
from flightlake.plans.lake import Lake
from tests.comparison import assert_rows_equal, get_single_row

INGESTED_AT = datetime(2024, 1, 1, 2, 30, tzinfo=UTC)

SNAPSHOTS = [
    """{"time": 1704070799, "states": [
        ["001234", "AAA1    ", "Aland", 1704070790, 1704070795, 10.5, 50.25, 1000, false, 100, 90,
         1.5, null, 1050, "0123", false, 0],
        ["12e345", "", "Borea", null, 1704070796, null, null, null, true, 0, 0,
         null, null, null, null, false, 0],
        ["abc001", null, "Aland", 1704070791, 1704070797, null, 40, -20, null, null, 180,
         0, null, -10, "7000", false, 0]]}""",
    """{"time": 1704070800, "states": [
        ["001234", "AAA1    ", "Aland", 1704070799, 1704070800, 11, 50.5, 4000, false, 200, 90,
         2, [1, 2], 4050, "0123", false, 0],
        ["ffffff", "ZZZ9    ", null, 1704070798, 1704070800, -70, -30, 0, false, 300, 270,
         -3, null, 30, "1200", true, 0]]}""",
    """{"states": [
        ["12e345", "BBB2    ", "Borea", 1704076190, 1704076195, 5, 45, 2000, false, 400, 45,
         4, null, 2080, "2000", false, 0]]}""",
    """{"time": 1704078000, "states": null}""",
]

REGISTRY_CSV = """\
ICAO24,Registration,ManufacturerName,Model,TypeCode,Operator,Owner,Built,Engines,Modes,ADSB,ACARS
001234,R-1,Acme,Swift,SW1,,"Air ""One"", Ltd",1998-03-01,2 x turbofan,false,true,false
001234,R-2,Acme,Later,SW2,,Other,2001-01-01,2,false,true,false
001234,R-3,Acme,Latest,SW3,,Other,2002-01-01,2,false,true,false
12e345,R-4,Birch,Heron,HE1,,,1998-02-30,1,false,false,false
abc001,R-5,,,,,,,,false,false,false
,R-6,Acme,Swift,SW1,,Nobody,2010-01-01,2,false,true,false
" ",R-7,Birch,Heron,HE1,,Nobody,2011-01-01,1,false,true,false
"""


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> Lake:
    landing_dir = tmp_path_factory.mktemp("landing")
    base_dir = tmp_path_factory.mktemp("example")
    for i, snapshot in enumerate(SNAPSHOTS):
        (landing_dir / f"{i}.json").write_text(snapshot)
        os.utime(landing_dir / f"{i}.json", (0, INGESTED_AT.timestamp()))
    (base_dir / "registry.csv").write_text(REGISTRY_CSV)

    lake = Lake(
        spark, *[str(base_dir / root) for root in ("raw", "clean", "published")]
    )
    runs.run_audited(lake, str(landing_dir), str(base_dir / "registry.csv"))
    return lake


@pytest.fixture(scope="module")
def silver(example):
    return example.read_hours()


def test_summary_metrics(example):
    assert get_single_row(example.report("summary").read()) == {
        "registry_rows": 7,
        "null_keys": 1,
        "surplus_rows": 2,
        "silver_aircraft": 4,
        "state_rows": 6,
        "airborne": 4,
        "grounded": 1,
        "without_position": 2,
        "mean_velocity": 200,
        "top_country": "Aland",
        "aircraft_seen": 4,
        "aircraft_unmatched": 1,
        "enriched_rows": 4,
        "csv_rows": 6,
        "parquet_rows": 6,
    }


def test_persisted_audit_reports(example):
    key_audits = [("before", 7, 1, 1, 1, 2), ("after", 4, 0, 1, 0, 0)]
    assert_rows_equal(example.report("registry_keys").read(), key_audits)
    flagged_registry_columns = [
        ("operator", 0, "empty"),
        ("modes", 4, "constant"),
        ("acars", 4, "constant"),
    ]
    assert_rows_equal(
        example.report("registry_columns").read().filter("verdict != 'kept'"),
        flagged_registry_columns,
    )
    flagged_state_columns = [
        ("position_source", 6, "constant"),
        ("sensors", 1, "constant"),
    ]
    assert_rows_equal(example.report("state_columns").read(), flagged_state_columns)
    assert_rows_equal(example.report("key_coverage").read(), [(4, 4, 3, 1)])


def test_registry_deduplication_keeps_first_row_per_icao24(example):
    assert_rows_equal(
        example.silver_aircraft.read().select("icao24", "model", "owner", "built"),
        [
            ("001234", "Swift", 'Air "One", Ltd', date(1998, 3, 1)),
            ("12e345", "Heron", None, None),
            ("abc001", None, None, None),
            (" ", "Heron", "Nobody", date(2011, 1, 1)),
        ],
    )


def test_missing_snapshot_time_falls_back_to_ingestion_time(silver):
    hourly_counts = [("2024-01-01-00", 3), ("2024-01-01-01", 2), ("2024-01-01-02", 1)]
    assert_rows_equal(silver.groupBy("snapshot_hour").count(), hourly_counts)
    assert_rows_equal(
        layers.latest_snapshot(silver).select("snapshot_time"), [(INGESTED_AT,)]
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (traffic.flight_status_split, [(6, 4, 1, 1, 400 / 6, 100 / 6)]),
        (traffic.traffic_summary, [(6, 4, 1, 200, 1396, "Aland")]),
        (traffic.velocity_stats, [(200, 0, 400, 1, 1 / 6)]),
        (traffic.velocity_quantiles, [(5, 100, 200, 300)]),
        (traffic.altitude_stats, [(1396, -20, 4000, 1440, -10, 4050, 1, 1 / 6)]),
        (traffic.top_countries, [(1, "Aland", 3), (2, "Borea", 2)]),
        (quality.position_completeness, [(6, 4, 2, 1)]),
        (quality.callsign_quality, [(6, 4, 1, 1)]),
    ],
)
def test_silver_reports(silver, report, expected):
    assert_rows_equal(report(silver), expected)


def test_gold_chart_data(example):
    gold_df = example.gold_states.read()
    assert_rows_equal(traffic.top_models(gold_df), [(1, "Heron", 2), (2, "Swift", 2)])
    assert (
        traffic.valid_positions(gold_df).count()
        == traffic.speed_altitude_points(gold_df).count()
        == 4
    )
    velocity_bins_df = (
        traffic.velocity_histogram(gold_df).filter("n_rows = 1").select("bin_no")
    )
    assert_rows_equal(velocity_bins_df, zip([1, 14, 27, 40]))
    altitude_bins_df = (
        traffic.altitude_histogram(gold_df).filter("n_rows = 1").select("bin_no")
    )
    assert_rows_equal(altitude_bins_df, zip([1, 11, 21, 40]))


@pytest.mark.parametrize(
    ("layout", "width"), [("standard", 20), ("compact", 16), ("all", 28)]
)
def test_gold_layouts_preserve_all_states(example, silver, layout, width):
    gold_df = layers.gold_states(silver, example.silver_aircraft.read(), layout)
    assert_rows_equal(profile.table_counts(gold_df, "icao24"), [(6, 4, width)])
