"""Decoding of landing encodings into lake types.

Landing records carry dates as days since 1970-01-01, timestamps as
microseconds since 1970 UTC and yes/no flags as numbers. Each function here is
a plain column expression, so decoding stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds since 1970 of 10000-01-01 00:00:00 UTC: values at or above it
# mean "still open" and decode to the last representable instant.
END_OF_TIME_MICROS = 253402300800000000
# 9999-12-31 23:59:59.999999 UTC in microseconds.
LAST_INSTANT_MICROS = END_OF_TIME_MICROS - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970 to a UTC timestamp; the open end is clamped.

    Decided per row, so a NULL stays NULL and microseconds are kept.
    """
    c = _col(c)
    return (F.when(c >= F.lit(END_OF_TIME_MICROS), F.timestamp_micros(F.lit(LAST_INSTANT_MICROS)))
            .otherwise(F.timestamp_micros(c)))


def decode_epoch_days(c: Column | str) -> Column:
    """Days since 1970-01-01 to a date."""
    return F.date_from_unix_date(_col(c).cast("int"))


def decode_flag(c: Column | str) -> Column:
    """1 is true; any other value, NULL included, is false."""
    return F.coalesce(_col(c).cast("decimal(10,0)") == F.lit(1), F.lit(False))


def to_epoch_micros(c: Column | str) -> Column:
    """Timestamp to microseconds since 1970 (the landing encoding)."""
    return F.unix_micros(_col(c).cast("timestamp"))


def micros_of_date(date_text: str) -> int:
    """Microseconds since 1970 of midnight UTC on an ISO date, e.g. '2025-01-01'."""
    return days_of_date(date_text) * 86_400 * 1_000_000


def days_of_date(date_text: str) -> int:
    """Days since 1970-01-01 of an ISO date."""
    import datetime as _dt

    return (_dt.date.fromisoformat(date_text) - _dt.date(1970, 1, 1)).days


def utc_date_of_micros(c: Column | str) -> Column:
    """UTC calendar date of a microsecond timestamp."""
    return F.to_date(F.timestamp_micros(_col(c)))


def month_start(date_col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(date_col, "month")
