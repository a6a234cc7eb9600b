"""UTC timestamp and date utilities.

All calculations are epoch-based, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewatt.functions.text import full_match

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_poll_time(text: Column | str) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss` as UTC. Return null for other formats or invalid timestamps."""
    return F.when(
        full_match(text, f"{_DATE} {_TIME_OF_DAY}"),
        F.try_to_timestamp(F.concat(text, F.lit("Z"))),
    )


def parse_snapshot_time(text: Column | str) -> Column:
    """Strictly parse `yyyy-MM-ddTHH:mm:ss.SSSZ`. Return null for other formats or invalid timestamps."""
    return F.when(
        full_match(text, rf"{_DATE}T{_TIME_OF_DAY}\.[0-9]{{3}}Z"),
        F.try_to_timestamp(text),
    )


def format_poll_time(time: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, dropping fractional seconds."""
    return F.timestamp_add("SECOND", F.unix_seconds(time), F.expr(_EPOCH_NTZ)).cast(
        "string"
    )


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of length `period_seconds` between the epoch and `time`."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def period_start(time: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period. Periods are aligned to midnight UTC."""
    return F.timestamp_seconds(period_number(time, period_seconds) * period_seconds)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.pmod(period_number(time, HOUR), 24).cast("int")


def is_weekend(time: Column | str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday in UTC."""
    return F.weekday(utc_day(time)) >= 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, rounded down."""
    micros = micros_between(start, end)
    return ((micros - F.pmod(micros, MICROS_PER_SECOND)) / MICROS_PER_SECOND).cast(
        "long"
    )
