"""Property tests comparing time-bucketed operators with a sequential scan of each key's history."""

from itertools import groupby
from operator import itemgetter

from hypothesis import given
from hypothesis import strategies as st

from flightlake.operators import sequences
from tests.comparison import assert_rows_equal
from tests.made_up import DAY, HOUR, START_TIME, at, create_df

MAX_GAP_SECONDS = 1_800
SCHEMA = "key string, time timestamp, value int"

KEYS = st.sampled_from("aab")
VALUES = st.sampled_from([None, 1, 2])
# Offsets in seconds near bucket boundaries and the maximum gap, with empty buckets in between.
SECONDS = st.builds(
    sum,
    st.tuples(
        st.sampled_from([-START_TIME.timestamp(), 0, HOUR, DAY, 5 * DAY]),
        st.sampled_from(
            [
                -MAX_GAP_SECONDS - 1,
                -MAX_GAP_SECONDS,
                -900,
                -1,
                0,
                1,
                900,
                MAX_GAP_SECONDS,
            ]
        ),
    ),
)
# At most one value for each key and second.
HISTORIES = st.dictionaries(st.tuples(KEYS, SECONDS), VALUES, min_size=25)


def history_to_df(spark, history):
    rows = [
        (key, to_optional_timestamp(seconds), value)
        for (key, seconds), value in history.items()
    ]
    return create_df(spark, SCHEMA, rows).repartition(3)


def to_optional_timestamp(seconds):
    return None if seconds is None else at(seconds)


def pair_with_predecessors(history):
    """Yield each (key, seconds) entry paired with the previous entry for that key, or None."""
    for _, entries in groupby(sorted(history), itemgetter(0)):
        entries = list(entries)
        yield from zip(entries, [None, *entries])


@given(HISTORIES)
def test_with_previous_returns_previous_row_regardless_of_gap(spark, history):
    expected = [
        (key, at(seconds), previous and at(previous[1]), history.get(previous))
        for (key, seconds), previous in pair_with_predecessors(history)
    ]
    lagged_df = sequences.with_previous(
        history_to_df(spark, history), ["key"], "time", ["value"]
    )
    assert_rows_equal(
        lagged_df.select("key", "time", "previous.time", "previous.value"), expected
    )


@given(HISTORIES)
def test_with_previous_within_gap_returns_null_beyond_max_gap(spark, history):
    expected = [
        (
            (key, at(seconds), int(seconds - previous[1]), history[previous])
            if previous and seconds - previous[1] <= MAX_GAP_SECONDS
            else (key, at(seconds), None, None)
        )
        for (key, seconds), previous in pair_with_predecessors(history)
    ]
    lagged_df = sequences.with_previous_within_gap(
        history_to_df(spark, history), ["key"], "time", ["value"], MAX_GAP_SECONDS
    )
    assert_rows_equal(
        lagged_df.select("key", "time", "gap_seconds", "previous.value"), expected
    )


@given(HISTORIES)
def test_sessions_split_when_max_gap_is_exceeded(spark, history):
    sessions_by_key: dict[str, list[list]] = {}
    for (key, seconds), previous in pair_with_predecessors(history):
        if not previous or seconds - previous[1] > MAX_GAP_SECONDS:
            sessions_by_key.setdefault(key, []).append([])
        sessions_by_key[key][-1].append(at(seconds))
    expected = [
        (key, session_number, times[0], times[-1], len(times))
        for key, sessions in sessions_by_key.items()
        for session_number, times in enumerate(sessions, 1)
    ]
    df = history_to_df(spark, history)
    slots_df = sequences.sessionize_slots(
        df.union(df), ["key"], "time", MAX_GAP_SECONDS
    )
    assert_rows_equal(sequences.sessions(slots_df, ["key"]), expected)


@given(HISTORIES, VALUES)
def test_version_is_valid_until_value_changes(spark, history, initial_value):
    change_log = [
        (("a", None), initial_value),
        *sorted(history.items(), key=itemgetter(0)),
    ]
    expected = []
    for key, entries in groupby(change_log, lambda entry: entry[0][0]):
        version_starts = [next(run) for _, run in groupby(entries, itemgetter(1))]
        boundaries = [
            to_optional_timestamp(seconds) for (_, seconds), _ in version_starts
        ] + [None]
        for version, (_, value) in enumerate(version_starts, 1):
            expected.append(
                (key, version, boundaries[version - 1], boundaries[version], value)
            )
    assert_rows_equal(
        sequences.build_version_history(
            history_to_df(spark, dict(change_log)), "key", "time", ["value"]
        ),
        expected,
    )


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "a", "b", "c", None]), SECONDS), min_size=40
    ),
    st.lists(
        st.tuples(
            KEYS | st.none(), SECONDS, st.sampled_from([0, 0, 1e-6, -0.5]), VALUES
        ),
        min_size=20,
    ),
)
def test_as_of_join_matches_latest_change_at_or_before_event(
    any_spark, raw_events, raw_changes
):
    events = [(key, at(seconds)) for key, seconds in raw_events]
    changes = [
        (key, at(seconds) + (at(fraction) - START_TIME), value, sequence_number)
        for sequence_number, (key, seconds, fraction, value) in enumerate(raw_changes)
    ]
    initial_change = ("a", None, 7, None)

    def get_values_as_of(key, event_time):
        candidates = [
            change
            for change in changes
            if key and change[0] == key and change[1] <= event_time
        ]
        fallback = initial_change if key == "a" else (None,) * 4
        return max(candidates, key=itemgetter(1, 3), default=fallback)[2:]

    joined_df = sequences.as_of_join(
        create_df(any_spark, "key string, seen timestamp", events),
        create_df(any_spark, f"{SCHEMA}, number int", [initial_change, *changes]),
        "key",
        event_time="seen",
        change_time="time",
        tie_break=["number"],
    )
    assert_rows_equal(
        joined_df, [(*event, *get_values_as_of(*event)) for event in events]
    )
