"""Date expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def day_of(ts_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(ts_col).cast("date")


def month_of(ts_col: str) -> Column:
    """Return the first day of the month, a cheaper grouping and shuffle key than its label."""
    return F.trunc(day_of(ts_col), "month")


def month_label(date_col: str) -> Column:
    """Format a date as year and month, such as ``2024-01``."""
    return F.date_format(date_col, "yyyy-MM")


def weekday(ts_col: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day_of(ts_col)) - 1


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    return day_of(ts_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(ts_col)
    )


def utc_instant(ts_col: str) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC, for Spark operations that require an instant."""
    return F.timestamp_seconds((F.col(ts_col) - midnight(EPOCH)).cast("decimal(18,6)"))


def epoch_date(seconds: Column, zone: str = "UTC") -> Column:
    """Convert Unix epoch seconds to a date in the given time zone."""
    utc_ts = F.timestamp_add("SECOND", seconds, midnight(EPOCH))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts).cast("date")


def in_date_range(ts_col: str, first: date, last: date | None = None) -> Column:
    """Check whether ``ts_col`` falls on a date from ``first`` to ``last``, inclusive.

    ``last`` defaults to ``first``. This is a plain range predicate on the column, so Parquet can
    skip row groups and a database can use an index.
    """
    end_exclusive = (last or first) + timedelta(days=1)
    return (F.col(ts_col) >= midnight(first)) & (
        F.col(ts_col) < midnight(end_exclusive)
    )


def date_range(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the last date {last} lies before the first date {first}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]
