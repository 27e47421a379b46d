"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Dates and times are computed from epoch offsets, which makes
them independent of the session time zone: an event's date is always its UTC
date.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def pii_hash(col: Column) -> Column:
    """Lower-case hex SHA-256 of the text after trimming U+0020 and lower-casing.

    Only ordinary spaces are trimmed (a non-breaking space stays), an empty or
    blank value hashes the empty string and null stays null.
    """
    return F.sha2(F.lower(F.trim(col.cast("string"), F.lit(" "))), 256)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_after(day: Column) -> Column:
    """00:00 UTC of the day after ``day``: the as-of instant of a daily batch."""
    return F.timestamp_seconds((F.unix_date(day).cast("long") + F.lit(1)) * F.lit(86400))


def minute_boundaries(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, counting minute boundaries crossed.

    Both instants are truncated to the minute first, so 08:00:59 to 08:01:00 is 1.
    Null when either side is null; negative when ``end`` is earlier.
    """
    s = F.floor(F.unix_micros(start) / F.lit(MICROS_PER_MINUTE))
    e = F.floor(F.unix_micros(end) / F.lit(MICROS_PER_MINUTE))
    return (e - s).cast("bigint")


def instant(value) -> Column:
    """A timestamp literal for a UTC instant given as datetime, date or ISO text."""
    return F.lit(to_utc_datetime(value)).cast("timestamp")


def to_utc_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = str(value).strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def to_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def error_array(codes: list[Column]) -> Column:
    """An ``array<string>`` of the non-null codes, in order; empty when none apply."""
    if not codes:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*codes)).cast("array<string>")


def row_hash(cols: list[Column]) -> Column:
    """SHA-256 over the JSON of a struct of the columns: a content fingerprint."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)
