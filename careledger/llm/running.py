"""Distributed running totals that avoid shuffling a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.operators.skew import CHUNKS_PER_PARTITION, MAX_CHUNKS


def stripe_count(df: DataFrame) -> int:
    """Return the number of stripes (buckets) needed to give each shuffle partition several."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(CHUNKS_PER_PARTITION * num_partitions, MAX_CHUNKS)


def running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    *,
    ranges: Sequence[str],
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``weight`` per ``keys`` group, excluding the current row.

    Rows are sorted by ``ranges`` and then by ``order``, which must break all ties. The ``ranges``
    columns split the table into a bounded number of buckets that are sorted and summed in parallel;
    only the bucket totals are combined in a single task. Key and range columns must be non-null.
    """
    bucket_cols = [*keys, *ranges]

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_totals = df.groupBy(*bucket_cols).agg(F.sum(weight).alias("total"))
    bucket_offsets = bucket_totals.select(
        *bucket_cols, sum_preceding(F.col("total"), keys, ranges).alias(output_col)
    )
    return df.join(bucket_offsets, bucket_cols).withColumn(
        output_col, F.col(output_col) + sum_preceding(weight, bucket_cols, order)
    )
