"""Tests that timestamp functions use UTC even though the session time zone is not UTC."""

from datetime import UTC, date, datetime

from hypothesis import given
from hypothesis import strategies as st

from flightlake.functions import times
from tests.comparison import assert_expression_results

TIMESTAMP_LISTS = st.lists(
    st.datetimes(datetime(1678, 1, 1), datetime(2262, 1, 1), timezones=st.just(UTC)),
    min_size=50,
)


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_from_epoch_returns_null_outside_nanosecond_timestamp_range(spark):
    cases = {
        0: utc_datetime(1970, 1, 1),
        -1: utc_datetime(1969, 12, 31, 23, 59, 59),
        9_223_372_036: utc_datetime(2262, 4, 11, 23, 47, 16),
        9_223_372_037: None,
        -9_223_372_037: None,
        1_709_337_600_000: None,
        -(2**63): None,
        None: None,
    }
    assert_expression_results(spark, "bigint", times.from_epoch("value"), cases)


@given(TIMESTAMP_LISTS)
def test_hour_label_matches_utc_calendar_hour(spark, timestamps):
    label = times.hour_label(times.period_number("value", times.HOUR))
    cases = {ts: ts.strftime("%Y-%m-%d-%H") for ts in timestamps}
    assert_expression_results(spark, "timestamp", label, cases | {None: None})


@given(TIMESTAMP_LISTS)
def test_timestamp_truncation_rounds_down(spark, timestamps):
    second_cases = {ts: ts.replace(microsecond=0) for ts in timestamps}
    assert_expression_results(
        spark, "timestamp", times.truncate_to_second("value"), second_cases
    )
    date_cases = {ts: ts.date() for ts in timestamps}
    assert_expression_results(spark, "timestamp", times.utc_date("value"), date_cases)


def test_parse_strict_date_accepts_only_valid_full_iso_dates(spark):
    invalid = [
        "1998",
        "1998-02-30",
        "1998-3-1",
        " 1998-03-01",
        "1998-03-01\n",
        "1998-03-01 10:00",
    ]
    invalid += ["0000-01-01", "١٩٩٨-٠٣-٠١", "unknown", "", None]
    cases = {"2000-02-29": date(2000, 2, 29), "2999-12-31": date(2999, 12, 31)}
    assert_expression_results(
        spark,
        "string",
        times.parse_strict_date("value"),
        cases | dict.fromkeys(invalid),
    )


def test_parse_utc_assumes_utc_when_time_zone_is_missing(spark):
    cases = {
        "2024-02-29": utc_datetime(2024, 2, 29),
        " 2024-02-29 10:30 ": utc_datetime(2024, 2, 29, 10, 30),
        "2024-02-29T10:30:15.25": utc_datetime(2024, 2, 29, 10, 30, 15, 250_000),
        "2024-02-29 10:30:00+02:00": utc_datetime(2024, 2, 29, 8, 30),
        "2024-02-30 10:30:00": None,
        "10:30:00": None,
        "now": None,
    }
    assert_expression_results(spark, "string", times.parse_utc("value"), cases)


def test_timestamps_are_formatted_in_utc(spark):
    cases = {utc_datetime(2024, 2, 29, 23, 59, 1): "29.02.2024 23:59", None: None}
    assert_expression_results(
        spark, "timestamp", times.format_utc("value", "dd.MM.yyyy HH:mm"), cases
    )
