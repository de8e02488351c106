"""Time expressions: ISO-8601 parsing, rounding and UTC calendar parts.

All results are independent of the session time zone: calendar parts are
computed from epoch seconds and text forms go through an explicit UTC
conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T', time, an optional 1-6 digit fraction and
# an optional 'Z' or +HH:MM / -HH:MM offset.  Nothing else, no white space.
ISO_EVENT_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Parse ISO-8601 event-time text to a TIMESTAMP instant, null when invalid.

    Naive text is read as UTC, 'Z' is UTC and a +HH:MM / -HH:MM offset is
    subtracted.  Offsets up to 23:59 are accepted; the wall-clock part must name
    a real calendar date and time.
    """
    t = _col(text)
    # In a text of the accepted form only an offset has a sign at this place.
    has_offset = t.substr(F.length(t) - F.lit(5), F.lit(1)).isin("+", "-")
    wall = F.when(has_offset, t.substr(F.lit(1), F.length(t) - F.lit(6))).otherwise(F.rtrim(t, F.lit("Z")))
    instant = F.concat(wall, F.lit("Z")).try_cast("timestamp")
    off_h = F.when(has_offset, t.substr(F.length(t) - F.lit(4), F.lit(2)).cast("int"))
    off_m = F.when(has_offset, t.substr(F.length(t) - F.lit(1), F.lit(2)).cast("int"))
    sign = F.when(t.substr(F.length(t) - F.lit(5), F.lit(1)) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_us = F.coalesce(
        sign * (off_h * F.lit(MICROS_PER_HOUR) + off_m * F.lit(MICROS_PER_MINUTE)), F.lit(0)
    )
    offset_ok = (~has_offset) | ((off_h < 24) & (off_m < 60))
    return F.when(
        t.rlike(ISO_EVENT_TIME) & offset_ok & instant.isNotNull(),
        F.timestamp_micros(F.unix_micros(instant) - offset_us),
    )


def floor_div(micros: Column, width: int) -> Column:
    """Floor division of a BIGINT by a positive constant, as BIGINT."""
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")


def round_time(ts: Column | str, width_us: int = MICROS_PER_SECOND) -> Column:
    """Round a timestamp to the nearest multiple of ``width_us`` microseconds
    since the epoch; an exact half goes to the even multiple.  Never truncates."""
    if width_us <= 0:
        raise ValueError("width must be positive")
    m = F.unix_micros(_col(ts))
    q = floor_div(m, width_us)
    r = F.pmod(m, F.lit(width_us))
    twice = r * 2
    up = F.when(twice > width_us, 1).when(
        (twice == width_us) & (F.pmod(q, F.lit(2)) == 1), 1
    ).otherwise(0)
    return F.timestamp_micros((q + up) * F.lit(width_us))


def floor_time(ts: Column | str, width_us: int) -> Column:
    """Floor a timestamp to a multiple of ``width_us`` microseconds since the epoch."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(floor_div(m, width_us) * F.lit(width_us))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0-23."""
    return F.pmod(floor_div(F.unix_micros(_col(ts)), MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """UTC minute of the hour, 0-59."""
    return F.pmod(floor_div(F.unix_micros(_col(ts)), MICROS_PER_MINUTE), F.lit(60)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp in UTC; the default pattern drops the fraction."""
    # Counted from the epoch, so the session's time zone and its repeated hours play no part.
    wall = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_micros(_col(ts)) / F.lit(1_000_000).cast("decimal(7,0)"))
    return F.date_format(wall, pattern)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch as DOUBLE, with microseconds."""
    return F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND))


def interval_micros(hours: int = 0, minutes: int = 0, seconds: float = 0) -> int:
    return int(round(((hours * 60 + minutes) * 60 + seconds) * MICROS_PER_SECOND))
