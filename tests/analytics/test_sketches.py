"""Tests that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter

import pytest

from flightlake.analytics import sketches
from flightlake.queries import traffic
from tests.comparison import collect_sorted_rows, run_sql

EXACT_AIRCRAFT_COUNTS_SQL = """
    SELECT coalesce(hour, day, 'all'), count(*), count(DISTINCT icao24)
    FROM (
        SELECT strftime(coalesce(server_timestamp, extraction_timestamp), '%Y-%m-%d-%H') AS hour,
               hour[:10] AS day, icao24
        FROM state_vectors WHERE icao24 IS NOT NULL
    )
    GROUP BY ROLLUP (day, hour)
"""
GRAIN_BY_KEY_LENGTH = {13: "hour", 10: "day", 3: "total"}


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequent_callsigns(actual_df, counts: Counter) -> None:
    total = counts.total()
    estimates = {
        callsign: estimate
        for callsign, estimate, reported_total in collect_sorted_rows(actual_df)
        if reported_total == total
    }
    assert len(estimates) == actual_df.count()
    assert {
        callsign for callsign in counts if counts[callsign] >= 0.005 * total
    } <= set(estimates)
    for callsign, estimate in estimates.items():
        assert counts[callsign] >= 0.004 * total
        assert abs(estimate - counts[callsign]) <= 0.001 * total


def test_estimates_distinct_aircraft_for_every_period(spark, data_dir):
    exact = {
        key: counts
        for key, *counts in collect_sorted_rows(
            run_sql(EXACT_AIRCRAFT_COUNTS_SQL, data_dir)
        )
    }
    estimates = collect_sorted_rows(traffic.distinct_aircraft_approx(spark, data_dir))
    assert sorted(key for _, key, *_ in estimates) == sorted(exact)
    for grain, key, row_count, approx_aircraft in estimates:
        assert (grain, row_count) == (GRAIN_BY_KEY_LENGTH[len(key)], exact[key][0])
        assert approx_aircraft == pytest.approx(exact[key][1], rel=0.05, abs=2)


def test_sketches_stay_small_and_deduplicate_aircraft_across_hours(spark):
    states = spark.range(600_000).selectExpr(
        "hex(id % 300000) AS icao24",
        "timestamp_seconds(id DIV 200000 * 3600) AS snapshot_time",
    )
    hourly_sketches = sketches.hourly_aircraft_sketches(states)
    assert max(len(row.sketch) for row in hourly_sketches.collect()) < 20_000
    for row in sketches.distinct_aircraft(hourly_sketches).collect():
        assert row.approx_aircraft == pytest.approx(min(row.n_rows, 300_000), rel=0.05)


def test_finds_all_frequent_callsigns(spark, data_dir):
    exact = run_sql(
        "SELECT callsign, count(*) FROM state_vectors GROUP BY ALL", data_dir
    )
    counts = Counter(
        {
            callsign: row_count
            for callsign, row_count in collect_sorted_rows(exact)
            if callsign
        }
    )
    assert_frequent_callsigns(
        traffic.frequent_callsigns_approx(spark, data_dir), counts
    )


def test_frequency_threshold_holds_when_cardinality_exceeds_sketch_capacity(spark):
    """Of 400,000 rows, a callsign with 2,000 must be reported and one with 1,599 must not."""
    callsign_expr = """CASE WHEN id % 200 = 0 THEN 'just in'
                   WHEN id % 200 = 1 AND id < 319800 THEN 'just out'
                   WHEN id % 3 = 0 THEN 'placeholder' ELSE string(id) END AS callsign"""
    states = spark.range(400_000, numPartitions=8).selectExpr(callsign_expr)
    counts = Counter(states.toArrow()["callsign"].to_pylist())
    assert (counts["just in"], counts["just out"]) == (2_000, 1_599)
    assert_frequent_callsigns(sketches.frequent_callsigns(states), counts)


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = run_sql(
        "SELECT velocity FROM state_vectors WHERE isfinite(velocity)", data_dir
    )
    speeds = sorted(exact["velocity"].to_pylist())
    estimates = sorted(traffic.velocity_quartiles_approx(spark, data_dir).collect())
    assert [row.probability for row in estimates] == [0.25, 0.5, 0.75]
    for probability, speed, count in estimates:
        low, high = (
            speeds[int((probability + rank_error) * count)]
            for rank_error in (-0.01, 0.01)
        )
        assert count == len(speeds) and speed in speeds and low <= speed <= high
