"""Reporting calendar: the date window a run covers and the name of its output.

Everything here is a column expression, so the same rules can resolve a nightly job, plan a
backfill and add period keys to fact rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.expressions import ColumnOrName, as_column

REPORTING_ZONE = "America/Bogota"
UNDATED = "undated"
# Spark formats dates via a 64-bit microsecond count. Leave room to expand a window to whole months.
_MAX_EPOCH_DAY = 2**63 // 86_400_000_000 - 32


class DateWindow(NamedTuple):
    """Inclusive start and end dates, plus the upper bound passed to the source query."""

    start: Column
    end: Column
    upper: Column


def local_date(utc_time: ColumnOrName, time_zone: str = REPORTING_ZONE) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a date in the reporting time zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), as_column(utc_time)).cast(
        "date"
    )


def day_window(
    run_date: Column,
    start_offset: Column | int,
    end_offset: Column | int,
    upper_offset: Column | int,
) -> DateWindow:
    """Build a window with start and end offset from the run date, and upper offset from the end.

    An offset yields null only if it overflows the supported date range (about 290,000 years).
    """

    def try_add_days(date: Column, days: Column | int) -> Column:
        epoch_day = F.unix_date(date).cast("long") + days
        return F.when(
            F.abs(epoch_day) <= _MAX_EPOCH_DAY,
            F.date_from_unix_date(epoch_day.cast("int")),
        )

    end = try_add_days(run_date, end_offset)
    return DateWindow(
        try_add_days(run_date, start_offset), end, try_add_days(end, upper_offset)
    )


def month_window(window: DateWindow) -> DateWindow:
    """Expand a window to whole months; the upper bound is always the day after the end."""
    end = F.last_day(window.end)
    return DateWindow(F.trunc(window.start, "month"), end, F.date_add(end, 1))


def year_window(year: Column) -> DateWindow:
    """Return the window for a calendar year, with null bounds if the year is outside 1-9999."""
    start = F.when(year.between(1, 9999), F.make_date(year, F.lit(1), F.lit(1)))
    upper = F.add_months(start, 12)
    return DateWindow(start, F.date_sub(upper, 1), upper)


def day_key(column: ColumnOrName) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyyMMdd``."""
    return F.date_format(as_column(column).cast("date"), "yyyyMMdd")


def month_key(column: ColumnOrName) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyyMM``."""
    return F.date_format(as_column(column).cast("date"), "yyyyMM")


def year_key(column: ColumnOrName) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy``."""
    return F.date_format(as_column(column).cast("date"), "yyyy")


def key_or_undated(key: Column) -> Column:
    """Default a null period key to ``UNDATED`` so rows without a date still have a partition."""
    return F.coalesce(key, F.lit(UNDATED))


def period_keys(window: DateWindow) -> dict[str, Column]:
    """Return string keys for a window's bounds, whole-month bounds, and start month and year."""
    month_bounds = month_window(window)
    return {
        **{f"{name}_key": day_key(bound) for name, bound in window._asdict().items()},
        **{
            f"month_{name}_key": day_key(bound)
            for name, bound in month_bounds._asdict().items()
        },
        "year_month_key": month_key(window.start),
        "year_key": year_key(window.start),
    }


def days_since_year_start(utc_time: ColumnOrName, start: Column) -> Column:
    """Count whole days since UTC midnight on 1 January of ``start``'s year; may exceed 365."""
    return F.datediff(as_column(utc_time).cast("date"), F.trunc(start, "year"))


def period_name(name: Column, window: DateWindow, grain: Column) -> Column:
    """Build the output name with a year, month or date range suffix; snapshots have no suffix."""
    suffix = (
        F.when(grain == "year", year_key(window.start))
        .when(grain == "month", month_key(window.start))
        .otherwise(F.concat(day_key(window.start), F.lit("_"), day_key(window.end)))
    )
    return F.when(grain == "snapshot", name).otherwise(
        F.concat(name, F.lit("_"), suffix)
    )
