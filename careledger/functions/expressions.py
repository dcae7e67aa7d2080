"""Helpers shared by the other expression modules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that none of the named columns is null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in column_names))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for an empty or all-null group."""
    return F.coalesce(F.sum(column), F.lit(0))
