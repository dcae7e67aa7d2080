"""Parsing, formatting and arithmetic for report dates and durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.functions.expressions import ColumnOrName, as_column

_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
# Days 1-28 exist in every month, so a match is a valid date without a calendar check.
_ALWAYS_VALID_DAY_FIRST_PATTERN = (
    r"\A(?:0?[1-9]|1[0-9]|2[0-8])/(?:0?[1-9]|1[0-2])/[12][0-9]{3}\z"
)
_DURATION_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def _split_three_parts(text: Column, separator: str) -> tuple[Column, Column, Column]:
    """Split into three parts by byte search, several times faster than regex capture groups."""
    middle = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    return (
        F.substring_index(text, separator, 1),
        middle,
        F.substring_index(text, separator, -1),
    )


def _raise_if_unparsed(parsed: Column, text: Column, value_type: str) -> Column:
    error = F.raise_error(F.concat(F.lit(f"invalid {value_type}: "), text))
    return F.coalesce(parsed, F.when(text != "", error))


def parse_day_first(column: ColumnOrName, strict: bool = False) -> Column:
    """Parse a string that exactly matches ``d/M/yyyy`` as a date.

    Null and empty strings return null. Invalid values return null, or fail the job if ``strict``.
    """
    text = as_column(column)
    year_first = F.concat_ws("-", *reversed(_split_three_parts(text, "/")))
    parsed = F.when(text.rlike(_DAY_FIRST_PATTERN), year_first.try_cast("date"))
    return _raise_if_unparsed(parsed, text, "date") if strict else parsed


def is_day_first(column: ColumnOrName) -> Column:
    """Check whether :func:`parse_day_first` accepts the string. Most values need no parsing."""
    text = as_column(column)
    return (
        text.rlike(_ALWAYS_VALID_DAY_FIRST_PATTERN) | parse_day_first(text).isNotNull()
    )


def day_first_variants(date: dt.date) -> list[str]:
    """Return all strings (at most four) that :func:`parse_day_first` parses as this date."""
    return sorted(
        {
            f"{date.day:0{d}}/{date.month:0{m}}/{date.year:04}"
            for d in (1, 2)
            for m in (1, 2)
        }
    )


def duration_minutes(column: ColumnOrName, strict: bool = False) -> Column:
    """Parse a duration under 24 hours that exactly matches ``H:m:s`` into whole minutes.

    Null and empty strings return null. Invalid values return null, or fail the job if ``strict``.
    """
    text = as_column(column)
    hours, minutes, _ = _split_three_parts(text, ":")
    parsed = F.when(
        text.rlike(_DURATION_PATTERN),
        hours.try_cast("int") * 60 + minutes.try_cast("int"),
    )
    return _raise_if_unparsed(parsed, text, "duration") if strict else parsed


def is_duration(column: ColumnOrName) -> Column:
    """Check whether :func:`duration_minutes` accepts the string."""
    return as_column(column).rlike(_DURATION_PATTERN)


def format_day_first(column: ColumnOrName) -> Column:
    """Format a date as ``dd/MM/yyyy``, the format used in the reports."""
    return F.date_format(column, "dd/MM/yyyy")


def wait_days(booked_on: ColumnOrName, appt_date: ColumnOrName) -> Column:
    """Count calendar days from booking to appointment; negative if booked afterwards."""
    return F.datediff(appt_date, booked_on)


def timestamp_ntz_literal(value: dt.date | dt.datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values, assuming 24-hour days."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")
