"""Daily counts of active spans, such as stays and waits, without exploding each span by day.

Each span becomes a +1 delta on its first day and a -1 delta on the day after its last. All windows
run over daily totals, so their size is bounded by the date range regardless of a group's row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spans_to_deltas(
    spans: DataFrame, start: str, stop: str, time_col: str = "day"
) -> DataFrame:
    """Emit a ``change`` of 1 at each span's start and -1 at its stop, unless the stop is null."""
    deltas_sql = f"array(({start} AS {time_col}, 1 AS change), ({stop} AS {time_col}, -1 AS change))"
    return spans.selectExpr("*", f"inline({deltas_sql})").filter(F.isnotnull(time_col))


def cumulative_sum(column: str, keys: Sequence[str]) -> Column:
    """Return the running total of ``column`` per group, up to and including each ``day``."""
    return F.zeroifnull(F.sum(column).over(Window.partitionBy(*keys).orderBy("day")))


def distinct_count_deltas(
    deltas: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Return daily deltas in the count of distinct non-null IDs with a span open at end of day."""
    grouped = deltas.filter(F.isnotnull(id_col)).groupBy(*keys, id_col, "day")
    daily_df = grouped.agg(F.sum("change").alias("change"))
    daily_df = daily_df.withColumn("level", cumulative_sum("change", [*keys, id_col]))
    return daily_df.selectExpr(
        *keys, "day", f"int(level > 0) - int(level > change) AS {output_col}"
    )


def fill_missing_days(
    deltas: DataFrame, keys: Sequence[str], last_day: dt.date
) -> DataFrame:
    """Build a date spine: one row per group and ``day``, from its first delta to ``last_day``."""
    start_df = (
        deltas.groupBy(*keys)
        .agg(F.min("day").alias("day"))
        .filter(F.col("day") <= last_day)
    )
    return start_df.withColumn("day", F.explode(F.sequence("day", F.lit(last_day))))
