"""Timestamp parsing and UTC conversion, all as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 5424 / RFC 3339 timestamp: date T time, 0-6 fraction digits, Z or +-hh:mm.
RFC5424_TS = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _int(c: Column) -> Column:
    return c.cast("int")


def wall_time(year, month, day, hour, minute, second, micros=None) -> Column:
    """A TIMESTAMP_NTZ from parts; NULL for an impossible date or a second of 60."""
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    ts = F.when(second <= 59, ts)
    if micros is not None:
        ts = F.timestamp_add("MICROSECOND", micros, ts)
    return ts


def rfc5424_wall_time(ts: Column) -> Column:
    """The wall time of an RFC 5424 timestamp string; NULL when invalid or `-`.

    The strict pattern is checked first; the cast to TIMESTAMP_NTZ then reads the
    wall time as written (it ignores the zone designator) and yields NULL for a
    date that does not exist.
    """
    return F.when(ts.rlike(RFC5424_TS), ts.try_cast("timestamp_ntz"))


def rfc5424_offset(ts: Column) -> Column:
    """The offset in minutes of a valid RFC 5424 timestamp string."""
    off = F.substring(ts, -6, 6)
    sign = F.when(F.substring(off, 1, 1) == "-", -1).otherwise(1)
    return F.when(ts.endswith("Z"), 0).otherwise(
        sign * (_int(F.substring(off, 2, 2)) * 60 + _int(F.substring(off, 5, 2)))
    )


def month_number(mon: Column) -> Column:
    """1-12 for an English month abbreviation."""
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), mon).cast("int")


def to_utc(local_ts: Column, offset_min: Column) -> Column:
    """Written wall time minus its offset: zone-less UTC, microseconds kept."""
    return F.timestamp_add("MINUTE", -offset_min, local_ts)
