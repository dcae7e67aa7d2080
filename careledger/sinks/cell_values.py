"""SQL expressions that convert between Spark types and the text stored in worksheet cells.

Dates and times are stored as days since the Excel epoch, with enough decimals for microsecond
precision. Dates before March 1900, which a spreadsheet cannot display, are stored as ISO strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from careledger.sinks.sheet_markup import DATE, NUMBER, TEXT, TIMESTAMP

_EPOCH = "'1899-12-30'"
_MIN_DISPLAY_DATE = "'1900-03-01'"
_NESTED_TYPES = (ArrayType, MapType, StructType)


def get_cell_kind(data_type: DataType) -> int | None:
    """Return the cell kind for a Spark type. Types with no spreadsheet equivalent map to text."""
    if isinstance(data_type, NumericType):
        return NUMBER
    return {DateType: DATE, TimestampNTZType: TIMESTAMP}.get(type(data_type), TEXT)


def to_cell(value_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that serialises a value to cell text."""
    if isinstance(data_type, StringType):
        return f"make_valid_utf8({value_sql})"
    if isinstance(data_type, DateType):
        serial_date = f"datediff({value_sql}, DATE {_EPOCH})"
        return f"if({value_sql} < DATE {_MIN_DISPLAY_DATE}, string({value_sql}), string({serial_date}))"
    if isinstance(data_type, TimestampNTZType):
        seconds = f"CAST({value_sql} - TIMESTAMP_NTZ {_EPOCH} AS decimal(20,6))"
        serial_date = (
            f"CAST(CAST({seconds} AS decimal(24,10)) / 86400 AS decimal(24,13))"
        )
        return f"if({value_sql} < TIMESTAMP_NTZ {_MIN_DISPLAY_DATE}, string({value_sql}), string({serial_date}))"
    if isinstance(data_type, TimestampType):
        return f"date_format({value_sql}, 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"
    if isinstance(data_type, BinaryType):
        return f"hex({value_sql})"
    return (
        f"to_json({value_sql})"
        if isinstance(data_type, _NESTED_TYPES)
        else f"string({value_sql})"
    )


def from_cell(text_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that parses cell text; the inverse of :func:`to_cell`."""
    cast_sql = f"CAST({text_sql} AS {data_type.simpleString()})"
    if isinstance(data_type, DateType):
        return f"if(contains({text_sql}, '-'), {cast_sql}, date_add(DATE {_EPOCH}, int({text_sql})))"
    if isinstance(data_type, TimestampNTZType):
        seconds = f"CAST(CAST({text_sql} AS decimal(24,13)) * 86400 AS decimal(20,6))"
        timestamp = f"TIMESTAMP_NTZ {_EPOCH} + CAST({seconds} AS INTERVAL SECOND)"
        return f"if(contains({text_sql}, '-'), {cast_sql}, {timestamp})"
    if isinstance(data_type, BinaryType):
        return f"unhex({text_sql})"
    if isinstance(data_type, _NESTED_TYPES):
        return f"from_json({text_sql}, '{data_type.simpleString()}')"
    return cast_sql
