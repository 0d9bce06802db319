"""Timestamp parsing and day arithmetic, each value parsed on its own."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time texts: a calendar date, optionally followed by 'T' or one space,
# HH:MM or HH:MM:SS with an optional fraction of 1 to 6 digits, and an optional
# 'Z' or +HH:MM / -HH:MM offset. Nothing else, not even surrounding spaces.
TIME_TEXT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?"
    r"(Z|([+-])([0-9]{2}):([0-9]{2}))?)?$"
)

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


# Parsing pattern for texts that already have the TIME_TEXT shape; strict
# resolution rejects impossible dates and times such as 2024-02-30 or 24:00.
TIME_PATTERN = "yyyy-MM-dd[['T'][' ']HH:mm[:ss][.SSSSSS][XXX]]"


def parse_utc(c: Column) -> Column:
    """Parse one time text to a UTC timestamp; anything not in TIME_TEXT, or an
    impossible date or time, gives null. No zone means UTC (the session zone);
    an offset (within +-18:00) is removed.
    """
    return F.when(c.rlike(TIME_TEXT), F.try_to_timestamp(c, F.lit(TIME_PATTERN)))


def iso_micros_text(ts: Column) -> Column:
    """A UTC timestamp as 'YYYY-MM-DDTHH:MM:SS.ffffff', the stored snapshot form."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def _floor_days(later: Column, earlier: Column) -> Column:
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("long")


def days_since_published(fetched: Column, published: Column) -> Column:
    """Whole 24-hour periods from publication to the snapshot, rounded down, never negative."""
    return F.greatest(F.lit(0).cast("long"), _floor_days(fetched, published))


def channel_age_days(published: Column, channel_created: Column) -> Column:
    """Whole 24-hour periods from channel creation to publication, rounded down, not clamped."""
    return _floor_days(published, channel_created)


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))
