"""Column expressions for UTC dates and timestamps.

Spark's built-in date functions depend on the session time zone. These helpers use epoch seconds instead, so jobs
produce the same dates and hours in every session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"
)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period, e.g. the UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / period_seconds) * period_seconds
    )


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), DAY_SECONDS) / HOUR_SECONDS).cast("int")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``2025-10-02 02:00:00+00``, including fractional seconds only if nonzero."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return F.concat(utc_ntz.cast("string"), F.lit("+00"))


def shard_name(day: Column | str) -> Column:
    """Format a date as a ``yyyyMMdd`` archive shard name. Arithmetic is several times faster than a formatter."""
    digits = F.year(day).cast("bigint") * 10000 + F.month(day) * 100 + F.day(day)
    return F.lpad(digits.cast("string"), 8, "0")


def shard_date(shard: Column) -> Column:
    """Parse a shard name as a date, returning null unless it is a valid ``yyyyMMdd`` date."""
    iso_date = F.concat_ws(
        "-", shard.substr(1, 4), shard.substr(5, 2), shard.substr(7, 2)
    )
    return F.when(shard.rlike(r"\A[0-9]{8}\z"), iso_date.try_cast("date"))


def parse_strict_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def strict_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a UTC offset, returning null for any other input."""
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ltz")
    )
