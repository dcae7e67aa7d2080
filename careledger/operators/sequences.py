"""Skew-tolerant window aggregates over the preceding rows of an ordered group.

A standard window sends an entire group to one task. Here, each hot key is split into consecutive
chunks that run in parallel, and each chunk is combined with the aggregate of the preceding chunks.
Without hot keys, the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from careledger.functions.expressions import ColumnOrName, as_column, quoted
from careledger.operators.skew import ChunkBoundaries, Sample


@dataclass(frozen=True)
class LookBack:
    """An aggregate over preceding rows that can be computed per chunk and then merged."""

    value: Column
    over_earlier: Callable[[Column, WindowSpec], Column]
    of_chunk: Callable[[Column, Column], Column]
    with_carried: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_row(*columns: str) -> LookBack:
    """Return the previous row's ``columns`` as a struct, or null for a group's first row."""
    return LookBack(
        value=F.struct(*columns),
        over_earlier=lambda value, window: F.lag(value).over(window),
        of_chunk=F.max_by,
        with_carried=F.coalesce,
    )


def preceding_count(condition: Column | None = None) -> LookBack:
    """Count the preceding rows, optionally only those matching ``condition``."""
    return preceding_sum(F.lit(1) if condition is None else F.when(condition, 1))


def preceding_sum(column: ColumnOrName) -> LookBack:
    """Sum ``column`` over the preceding rows, defaulting to 0."""
    return LookBack(
        value=as_column(column),
        over_earlier=lambda value, window: F.zeroifnull(
            F.sum(value).over(_preceding_frame(window))
        ),
        of_chunk=lambda value, _: F.sum(value),
        with_carried=lambda local_sum, prefix_sum: local_sum + F.zeroifnull(prefix_sum),
    )


def preceding_max(column: ColumnOrName) -> LookBack:
    """Return the maximum non-null value of ``column`` over the preceding rows."""
    return LookBack(
        value=as_column(column),
        over_earlier=lambda value, window: F.max(value).over(_preceding_frame(window)),
        of_chunk=lambda value, _: F.max(value),
        with_carried=F.greatest,
    )


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions for :func:`look_back` that order ``column`` ascending, nulls last."""
    return [F.isnull(column), F.col(column)]


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sample: Sample | None = None,
    **aggs: LookBack,
) -> DataFrame:
    """Add one column per aggregate in ``aggs``, computed over preceding rows with the same keys.

    ``order`` is ascending with nulls first and must be unique within a group. Null keys compare
    equal, as in any window. Pass an existing ``sample`` to avoid sampling the input again.
    """
    order = [as_column(sort_col) for sort_col in order]
    boundaries = ChunkBoundaries.find(rows, keys, order, sample)
    if boundaries is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {n: agg.over_earlier(agg.value, window) for n, agg in aggs.items()}
        )

    window = Window.partitionBy("_chunk", *keys).orderBy(*order)
    return (
        boundaries.number(rows, "_chunk")
        .withColumns(
            {n: agg.over_earlier(agg.value, window) for n, agg in aggs.items()}
        )
        .join(
            F.broadcast(_chunk_prefix_aggregates(rows, boundaries, order, aggs)),
            "_chunk",
            "left",
        )
        .withColumns(
            {
                n: agg.with_carried(F.col(n), F.col(f"_from.{n}"))
                for n, agg in aggs.items()
            }
        )
        .drop("_chunk", "_from")
    )


def _chunk_prefix_aggregates(
    rows: DataFrame,
    boundaries: ChunkBoundaries,
    order: Sequence[Column],
    aggs: dict[str, LookBack],
) -> DataFrame:
    """Aggregate the chunks preceding each hot-key chunk. Output is bounded at one row per chunk."""
    totals_df = (
        boundaries.number(rows.filter(boundaries.may_be_hot), "_chunk")
        .groupBy("_chunk")
        .agg(
            *[
                agg.of_chunk(agg.value, F.struct(*order)).alias(name)
                for name, agg in aggs.items()
            ]
        )
    )
    window = Window.partitionBy(boundaries.group_of(F.col("_chunk"))).orderBy("_chunk")
    prefix_cols = [
        agg.over_earlier(F.col(name), window).alias(name) for name, agg in aggs.items()
    ]
    return totals_df.select("_chunk", *prefix_cols).select(
        "_chunk", F.struct(*aggs).alias("_from")
    )


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, agg_fn
) -> DataFrame:
    payload = F.struct(*[quoted(name) for name in rows.columns if name not in keys])
    deduplicated_df = rows.groupBy(*keys).agg(agg_fn(payload, order).alias("_row"))
    return deduplicated_df.select(*keys, "_row.*").selectExpr(
        *map(quoted, rows.columns)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Keep the row with the lowest ``order`` per key, using map-side partial aggregation."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Keep the row with the highest ``order`` per key, using map-side partial aggregation."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)
