"""UTC date and timestamp expressions.

Spark's calendar functions use the session time zone. These use epoch seconds instead, so a row is
assigned to the same hour regardless of the session's settings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    floor,
    get_json_object,
    lit,
    lpad,
    month,
    pmod,
    timestamp_seconds,
    to_json,
    trim,
    unix_seconds,
    when,
    year,
)

from flightlake.functions import ColumnOrName, as_column

HOUR = 3_600
DAY = 86_400

# The largest epoch second that fits the 64-bit nanosecond timestamps most other tools use.
MAX_EPOCH_SECONDS = 9_223_372_036


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; null if out of range, e.g. for epoch milliseconds."""
    seconds = as_column(seconds)
    in_range = seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return timestamp_seconds(when(in_range, seconds))


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, after truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def date_of_day(day_number: ColumnOrName) -> Column:
    """Convert an epoch day, as returned by ``period_number(timestamp, DAY)``, to a date."""
    return date_from_unix_date(as_column(day_number).cast("int"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_of_day(period_number(timestamp, DAY))


def hour_label(hour_number: ColumnOrName) -> Column:
    """Format ``period_number(timestamp, HOUR)`` as ``yyyy-MM-dd-HH``, which sorts in time order."""
    hour_number = as_column(hour_number)
    day = date_of_day(floor(hour_number / 24))
    # Left-padding to three characters with "-0" adds the separator and any leading zero.
    parts = [
        lpad(part, 3, "-0") for part in (month(day), F.day(day), pmod(hour_number, 24))
    ]
    return concat(lpad(year(day), 4, "0"), *parts)


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, or return null. A plain cast would accept a bare year."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def parse_utc(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime as a timestamp, defaulting to UTC; null if invalid."""
    text = trim(as_column(text))
    with_zone = (
        when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), concat(text, lit(" 00:00:00Z")))
        .when(
            text.rlike(r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d\z"), concat(text, lit(":00Z"))
        )
        .when(text.rlike(r"\A\d{4}-\d\d-\d\d[ T][\d:.]+\z"), concat(text, lit("Z")))
        .when(text.rlike(r"\A\d{4}-\d\d-\d\d[ T]\d"), text)
    )
    return with_zone.try_cast("timestamp")


def format_utc(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp in UTC via ``to_json``, which unlike ``date_format`` takes a time zone."""
    timestamp = as_column(timestamp)
    json_array = to_json(
        array(timestamp), {"timestampFormat": pattern, "timeZone": "UTC"}
    )
    return when(timestamp.isNotNull(), get_json_object(json_array, "$[0]"))
