"""Split each dataset into files by its own row count, regardless of input partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from careledger.functions.expressions import quoted
from careledger.operators.skew import is_small, is_parquet_scan
from careledger.session import create_literal_df
from careledger.storage import ScratchSpace

# A sheet has 1,048,576 rows, and the header takes one.
MAX_SHEET_ROWS = 1_048_575
# Session config key for lowering the row limit per file.
ROWS_PER_FILE_CONF = "spark.careledger.rowsPerFile"
PART_COLUMN = "_part"
# Limit on datasets counted during materialisation. Beyond it, counting needs a separate scan.
_TRACKED_DATASETS = 10_000


def rows_per_file(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_FILE_CONF, str(MAX_SHEET_ROWS)))


@contextmanager
def in_parts(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    size: int,
    compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    counts: Mapping[str, int] | None = None,
) -> Iterator[DataFrame]:
    """Partition and sort rows so that every file except a dataset's last is full.

    The writer must start a new file for each ``key`` and ``PART_COLUMN`` value, and after every
    ``size`` rows. Datasets that span several files have their rows numbered, so each file gets its
    own task. A small input skips counting and becomes a single part, which the writer splits at
    the same row boundaries.

    ``compact`` transforms the rows before they are shuffled and passed to the writer. It may
    replace any column except ``key`` and ``order``. Pass exact ``counts`` for every dataset, if
    known, to avoid a scan to count rows that are already stored.
    """
    spark = rows.sparkSession
    sort_cols = [F.asc_nulls_last(name) for name in order]
    parallelism = spark.sparkContext.defaultParallelism
    if is_small(rows):
        sorted_df = (
            compact(rows)
            .repartition(parallelism, key)
            .sortWithinPartitions(key, *sort_cols)
        )
        yield sorted_df.withColumn(PART_COLUMN, F.lit(0))
        return
    with ScratchSpace(spark, "parts") as scratch:
        materialised_df, counts = (
            (rows, counts)
            if is_parquet_scan(rows)
            else _materialise_with_counts(rows, key, scratch)
        )
        if counts is None:
            counts = dict(materialised_df.groupBy(key).count().collect())
        file_counts = {name: -(-count // size) for name, count in counts.items()}
        multi_file_keys = [name for name, count in file_counts.items() if count > 1]
        parts_df = compact(
            materialised_df.filter(~F.col(key).isin(multi_file_keys))
        ).withColumn("_before", F.lit(0))
        if multi_file_keys:
            multi_file_df = compact(
                materialised_df.filter(F.col(key).isin(multi_file_keys))
            )
            parts_df = parts_df.unionByName(
                _with_row_offsets(multi_file_df, key, order, scratch)
            )
        parts_df = parts_df.withColumn(PART_COLUMN, F.expr(f"_before DIV {size}"))
        partitioned_df = _repartition_by_file(parts_df, key, file_counts)
        yield partitioned_df.sortWithinPartitions("_before", *sort_cols).drop("_before")


def _materialise_with_counts(
    rows: DataFrame, key: str, scratch: ScratchSpace
) -> tuple[DataFrame, dict[str, int] | None]:
    """Materialise the rows and count them per dataset in the same pass.

    An observation cannot group, but ``approx_top_k`` is exact while it can track every distinct
    value. The returned counts are None if there are too many datasets.
    """
    observation = Observation()
    max_tracked = _TRACKED_DATASETS
    counts = F.expr(
        f"approx_top_k({quoted(key)}, {max_tracked}, {max_tracked}) AS counts"
    )
    is_exact = (F.size(F.collect_set(key)) < max_tracked).alias("is_exact")
    materialised_df = scratch.materialise(rows.observe(observation, counts, is_exact))
    return materialised_df, (
        dict(observation.get["counts"]) if observation.get["is_exact"] else None
    )


def _with_row_offsets(
    rows: DataFrame, key: str, order: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add ``_before``, the zero-based offset of each row within its dataset.

    Rows are sorted in parallel and materialised with IDs that are sequential within each partition.
    Row counts per dataset and partition then convert those IDs to offsets within the dataset.
    """
    row_id = F.monotonically_increasing_id
    if order:
        # A global sort reads its input twice, first to sample range boundaries. The row ID breaks
        # ties, so rows with equal sort keys can be split across tasks.
        sort_cols = [key, *map(F.asc_nulls_last, order), "_serial"]
        sorted_df = scratch.materialise(rows.withColumn("_serial", row_id())).orderBy(
            *sort_cols
        )
    else:
        sorted_df = rows.sortWithinPartitions(key)
    indexed_df = sorted_df.withColumns(
        {"_serial": row_id(), "_task": F.spark_partition_id()}
    )
    materialised_df = scratch.materialise(indexed_df)
    partition_stats_df = materialised_df.groupBy(key, "_task").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(key).orderBy("_task")
    ) - F.col("_rows")
    offsets_df = partition_stats_df.select(
        key, "_task", (preceding_rows - F.col("_first")).alias("_shift")
    )
    return (
        materialised_df.join(F.broadcast(offsets_df), [key, "_task"])
        .withColumn("_before", F.col("_serial") + F.col("_shift"))
        .drop("_serial", "_task", "_shift")
    )


def _repartition_by_file(
    parts_df: DataFrame, key: str, file_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition to exactly one partition per output file, given each dataset's file count."""
    file_offsets_df = create_literal_df(
        parts_df.sparkSession,
        list(zip(file_counts, accumulate(file_counts.values(), initial=0))),
        "_dataset string, _first_file int",
    )
    joined_df = parts_df.join(
        F.broadcast(file_offsets_df), F.col(key) == F.col("_dataset"), "left"
    )
    partition_id = (F.col("_first_file") + F.col(PART_COLUMN)).cast("int")
    return joined_df.repartitionById(
        max(sum(file_counts.values()), 1), partition_id
    ).drop(*file_offsets_df.columns)
