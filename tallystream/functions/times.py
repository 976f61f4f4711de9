"""Timestamp parsing, bucketing and formatting in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"[T ]\d\d:\d\d"
_SECONDS = r"(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_WITH_OFFSET = rf"^\s*{_DATE}{_HOUR_MINUTE}{_SECONDS}{_OFFSET}\s*$"
_WITHOUT_OFFSET = rf"^\s*{_DATE}(?:{_HOUR_MINUTE}{_SECONDS})?\s*$"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_timestamp(column: str) -> Column:
    """Parse an ISO-8601 string column as a timestamp, returning null for malformed values.

    A missing time defaults to midnight and a missing offset to UTC. A plain cast would apply the
    session time zone and resolve time-only strings against the current date. The most common
    format, microseconds with ``+00:00``, takes a fast path with no regex or time zone lookup.
    """

    def parse_utc_sql(local_time: str) -> str:
        since_epoch = f"try_cast({local_time} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        return f"timestamp_micros(({since_epoch}) DIV INTERVAL '0.000001' SECOND)"

    is_canonical = f"substr({column}, 27) = '+00:00' AND substr({column}, 11, 1) = 'T'"
    with_seconds = f"regexp_replace({column}, r'({_HOUR_MINUTE})(?=[Z+-])', '$1:00')"
    return F.expr(f"""
        CASE WHEN {is_canonical} THEN {parse_utc_sql(f"substr({column}, 1, 26)")}
             WHEN {column} RLIKE r'{_WITH_OFFSET}' THEN try_cast({with_seconds} AS TIMESTAMP)
             WHEN {column} RLIKE r'{_WITHOUT_OFFSET}' THEN {parse_utc_sql(column)}
        END
    """)


def has_time_component(column: str) -> Column:
    """Return whether an ISO-8601 string includes a time as well as a date."""
    return F.col(column).rlike(_DATE + _HOUR_MINUTE)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index, counted from the epoch, of the time bucket containing a timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket."""
    return F.timestamp_micros(time_bucket(timestamp, width) * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return F.pmod(time_bucket(timestamp, timedelta(hours=1)), F.lit(24))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def format_utc_time(timestamp: Column | str, separator: str = ":") -> Column:
    """Format a timestamp's UTC hour, minute and second as two digits each."""
    minute = F.pmod(time_bucket(timestamp, timedelta(minutes=1)), F.lit(60))
    second = F.pmod(time_bucket(timestamp, timedelta(seconds=1)), F.lit(60))
    return F.format_string(
        separator.join(["%02d"] * 3), utc_hour(timestamp), minute, second
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a non-null timestamp as an ISO-8601 UTC string with microsecond precision."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(1_000_000))
    date_str = utc_date(timestamp).cast("string")
    return F.format_string(
        "%sT%s.%06d+00:00", date_str, format_utc_time(timestamp), micros
    )
