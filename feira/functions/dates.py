"""Calendar helpers.

Periods are the first day of a month or year as ``DATE``. Filters on a year
or a month are written as half-open ranges on the raw timestamp with
``TIMESTAMP_NTZ`` literals, so they reach the Parquet reader as pushed
filters instead of being evaluated after a ``year(...)`` call.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as DATE."""
    return F.trunc(F.to_date(ts), "month")


def year_start(ts: Column | str) -> Column:
    """First day of the year of a timestamp, as DATE."""
    return F.trunc(F.to_date(ts), "year")


def month_label(ts: Column | str) -> Column:
    """Label such as ``2016.10`` for the month of a timestamp (``yyyy``, not week-year ``YYYY``)."""
    return F.date_format(ts, "yyyy.MM")


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (a Python datetime would become a zoned timestamp)."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def year_range(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def month_label_range(label: str) -> tuple[dt.date, dt.date]:
    """Turn a month label such as ``2016.10`` into ``[first day, first day of next month)``."""
    match = re.fullmatch(r"\s*(\d{4})\.(\d{1,2})\s*", label)
    if not match or not 1 <= int(match.group(2)) <= 12:
        raise ValueError(f"month must look like YYYY.MM, got {label!r}")
    year, month = int(match.group(1)), int(match.group(2))
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_range(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ntz(start)) & (col < ntz(end))


def _seconds(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col.cast("timestamp_ntz").cast("timestamp")) / F.lit(1_000_000.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as DOUBLE; NULL if either is NULL."""
    return _seconds(end) - _seconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def days_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / F.lit(86400.0)
