"""Grouped counts and cross-tabulation by category.

Both drop rows with a null key, since those rows do not belong to any report group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.columns import drop_null_keys
from careledger.session import create_literal_df
from careledger.storage import ScratchSpace


def _count_or_sum(value: str | None) -> Column:
    return F.count("*") if value is None else F.sum(value)


def group_count(
    df: DataFrame, keys: Sequence[str], output_col: str = "row_count"
) -> DataFrame:
    """Return the row count of each group in ``output_col``."""
    return drop_null_keys(df, keys).groupBy(*keys).agg(F.count("*").alias(output_col))


@dataclass(frozen=True)
class Crosstab:
    """A sparse crosstab of groups by ``categories`` that stores only the populated ``cells``."""

    cells: DataFrame
    keys: Sequence[str]
    categories: DataFrame

    def long(self, value: str) -> DataFrame:
        """Return long format: one row per group and category, with no limit on categories."""
        (category_col,) = self.categories.columns
        labels = self.categories.agg(F.collect_list(category_col)).scalar()
        long_df = self._by_group().withColumn("_labels", labels)
        long_df = long_df.withColumn(category_col, F.explode("_labels"))
        return long_df.select(
            *self.keys, category_col, _cell_value(F.col(category_col)).alias(value)
        )

    def wide_tables(self) -> Iterator[DataFrame]:
        """Yield wide format: one row per group and one column per category, sorted by name.

        Categories beyond ``spark.sql.pivotMaxValues`` overflow into additional tables.
        """
        max_values = int(self.cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        category_rows = self.categories.orderBy(
            *self.categories.columns
        ).toLocalIterator()
        for labels in batched((row[0] for row in category_rows), max_values):
            column_names = _column_names(labels, self.keys).items()
            pivot_cols = [
                _cell_value(F.lit(label)).alias(name) for label, name in column_names
            ]
            yield self._by_group().select(*self.keys, *pivot_cols)

    def _by_group(self) -> DataFrame:
        entries = F.collect_list(F.struct(*self.categories.columns, "_cell"))
        return self.cells.groupBy(*self.keys).agg(
            F.map_from_entries(entries).alias("_cells")
        )


def _cell_value(label: Column) -> Column:
    return F.zeroifnull(F.try_element_at("_cells", label))


def crosstab(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    required: Iterable[str] = (),
    value: str | None = None,
) -> Crosstab:
    """Count rows, or sum ``value``, per group and string category. Empty cells default to 0.

    The result includes all observed categories plus the ``required`` ones. Rows with a null
    category are dropped.
    """
    spark = df.sparkSession
    cells = ScratchSpace(spark, "crosstab").materialise(
        drop_null_keys(df, [*keys, category_col])
        .groupBy(*keys, category_col)
        .agg(_count_or_sum(value).alias("_cell"))
    )
    required_df = create_literal_df(
        spark, [(label,) for label in required], "label string"
    )
    return Crosstab(
        cells, keys, cells.select(category_col).union(required_df).distinct()
    )


def _column_names(categories: Sequence[str], keys: Sequence[str]) -> dict[str, str]:
    """Map categories to column names, appending underscores on case-insensitive collisions."""
    used_names = {key.lower() for key in keys} | {""}
    names = {}
    for label in categories:
        name = label
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[label] = name
    return names
