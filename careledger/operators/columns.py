"""Projections and filters that do not require a shuffle."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from careledger.functions.expressions import all_not_null, quoted
from careledger.functions.text import TRUNCATION_MARKER, TEXT_LIMIT, cut_text
from careledger.layouts import LayoutError


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def positional_rename(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position. Raise ``LayoutError`` if the column count differs."""
    if len(df.columns) != len(names):
        raise LayoutError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def select_rename(df: DataFrame, renames: Iterable[tuple[str, str]]) -> DataFrame:
    """Select ``(column, alias)`` pairs in order. A column may be selected under several aliases."""
    return df.selectExpr(*[f"{quoted(old)} AS {quoted(new)}" for old, new in renames])


def blank_to_null(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace empty strings with null in the given columns. Whitespace-only values are kept."""
    return df.selectExpr(
        *[
            (
                f"nullif({quoted(name)}, '') AS {quoted(name)}"
                if name in columns
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(all_not_null(keys))


def filter_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.filter(~all_not_null(columns))


def fill_nulls_from(
    df: DataFrame, target_cols: Iterable[str], fallback_col: str
) -> DataFrame:
    """Fill nulls in each target column with the row's value of ``fallback_col``."""
    return df.withColumns(
        {name: F.coalesce(name, fallback_col) for name in target_cols}
    )


def ensure_columns(
    df: DataFrame, columns: Iterable[str], default: object = 0
) -> DataFrame:
    """Add missing columns with a default value, leaving existing columns unchanged."""
    return df.withColumns(
        {name: F.lit(default) for name in columns if name not in df.columns}
    )


def truncate_long_text(
    df: DataFrame, limit: int = TEXT_LIMIT, marker: str = TRUNCATION_MARKER
) -> DataFrame:
    """Truncate values longer than ``limit`` in every string column. Other types are unchanged."""
    truncated = {
        name: cut_text(quoted(name), limit, marker) for name in text_columns(df)
    }
    return df.withColumns(truncated)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
