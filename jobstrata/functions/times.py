"""Date and timestamp parsing for feed data. Invalid input returns null instead of raising an error."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nominal time of day assigned to a landing or a rebuilt snapshot.
RUN_TIME_OF_DAY = time(6, tzinfo=UTC)

_SECONDS_PER_DAY = 86_400
_LOCAL_DATETIME_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))"
)
_ANY_OFFSET_PATTERN = (
    _LOCAL_DATETIME_PATTERN + r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)
_FULL_OFFSET_PATTERN = _LOCAL_DATETIME_PATTERN + r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
_ZERO_FILL = "0000-00-00T00:00:00.000000"

# Epoch seconds of 0001-01-01 and of 10000-01-01.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO date or datetime ('T' or space separator) as a timestamp, assuming UTC if it has no offset.

    A plain Spark cast would accept '2024' or a bare time of day, and reject an offset directly after the minutes.
    """
    offset = F.regexp_extract(F.substring(text, -9, 9), r"[:.\d]{3}([+-][:\d]+)\z", 1)
    hhmm = F.rpad(F.replace(offset, F.lit(":")), 5, "0").try_cast("bigint")
    offset_minutes = (hhmm / 100).cast("bigint") * 60 + hhmm % 100
    local_as_utc = F.try_to_timestamp(
        F.concat(_extract_local_datetime(text, _ANY_OFFSET_PATTERN), F.lit("Z"))
    )
    return F.timestamp_micros(F.unix_micros(local_as_utc) - offset_minutes * 60_000_000)


def normalize_iso(text: Column | str) -> Column:
    """Normalize a valid ISO string with a full offset or no offset to `YYYY-MM-DDTHH:MM:SS[.ffffff][+HH:MM]`."""
    local_iso = F.replace(
        F.translate(_extract_local_datetime(text, _FULL_OFFSET_PATTERN), " ", "T"),
        F.lit(".000000"),
    )
    offset = F.replace(
        F.regexp_extract(text, _FULL_OFFSET_PATTERN, 2), F.lit("Z"), F.lit("+00:00")
    )
    return F.when(
        F.try_to_timestamp(local_iso).isNotNull(), F.concat(local_iso, offset)
    )


def _extract_local_datetime(text: Column | str, pattern: str) -> Column:
    """Extract the local datetime, padded or truncated to microseconds. Non-matching text yields an invalid date."""
    matched = F.regexp_extract(text, pattern, 1)
    return F.substring(F.overlay(F.lit(_ZERO_FILL), matched, 1), 1, len(_ZERO_FILL))


def epoch_to_text(ticks: Column, ticks_per_second: int) -> Column:
    """Format an epoch value as a UTC datetime string for `normalize_iso`; null outside the years 1 to 9999."""
    tick_interval = F.expr(f"INTERVAL {1_000_000 // ticks_per_second} MICROSECONDS")
    timestamp_ntz = (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + tick_interval * ticks
    )
    in_range = ticks.between(
        _FIRST_SECOND * ticks_per_second, _END_SECOND * ticks_per_second - 1
    )
    return F.when(in_range, F.concat(timestamp_ntz.cast("string"), F.lit("Z")))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of the given date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def run_timestamp(day: Column | str) -> Column:
    """Return the timestamp of the daily run on the given date."""
    return F.timestamp_seconds(
        F.unix_seconds(utc_midnight(day)) + RUN_TIME_OF_DAY.hour * 3_600
    )


def run_time_on(day: date) -> datetime:
    """Return the equivalent of `run_timestamp` for a Python date."""
    return datetime.combine(day, RUN_TIME_OF_DAY)
