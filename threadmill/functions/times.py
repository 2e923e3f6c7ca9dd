"""Time expressions that do not depend on the session time zone.

Spark's ``date_trunc`` and ``date_format`` follow ``spark.sql.session.timeZone``.
Months here are UTC calendar months whatever the session says, so they are
computed from epoch seconds through ``DATE`` values, which carry no zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def date_start(d: Column) -> Column:
    """The first instant (UTC) of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86400))


def month_start(ts: Column) -> Column:
    """The first instant of the UTC calendar month of ``ts``."""
    return date_start(F.trunc(utc_date(ts), "month"))


def month_index(ts: Column) -> Column:
    """Months since year 0 of the UTC month of ``ts`` (year * 12 + month - 1)."""
    d = utc_date(ts)
    return F.year(d) * 12 + F.month(d) - 1


def iso_date(ts: Column) -> Column:
    """``YYYY-MM-DD`` of the UTC date of ``ts``; for text sinks."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def month_bounds(month: str) -> tuple[_dt.datetime, _dt.datetime]:
    """Half-open UTC bounds of a ``YYYY-MM`` month as aware datetimes."""
    try:
        year_s, month_s = month.split("-")
        year, mon = int(year_s), int(month_s)
        start = _dt.datetime(year, mon, 1, tzinfo=_dt.timezone.utc)
    except (ValueError, AttributeError) as exc:
        raise ValueError(f"month must be 'YYYY-MM', got {month!r}") from exc
    end = _dt.datetime(year + (mon == 12), mon % 12 + 1, 1, tzinfo=_dt.timezone.utc)
    return start, end


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; NULL outside years 1 to 9999."""
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )
