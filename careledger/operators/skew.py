"""Detect hot keys that are too large for one task, so that windows and joins can split them.

Work is measured in *chunks*, each a quarter of the rows in a balanced shuffle partition. A single
sample of the key columns identifies groups larger than one chunk. A table has at most
``MAX_CHUNKS`` chunks, so the metadata that is collected and broadcast does not grow with the data.

Sampling only affects how rows are partitioned, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Spark session config keys.
SMALL_INPUT_BYTES = "spark.careledger.smallInputBytes"
MIN_CHUNK_ROWS = "spark.careledger.minChunkRows"
_DEFAULTS = {SMALL_INPUT_BYTES: 8 << 20, MIN_CHUNK_ROWS: 20_000}

CHUNKS_PER_PARTITION = 4
MAX_CHUNKS = 16_384
SAMPLES_PER_CHUNK = 32
_SMALL_INPUTS_PER_PARTITION = 8
# Boundaries are serialised as JSON and need microsecond precision to preserve their order.
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of all sources from plan statistics, without running a job.

    A source of unknown size, such as a database table, is treated as very large.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return True if the inputs are small enough to broadcast and too small to have hot keys."""
    return estimate_input_bytes(rows) <= _get_int_setting(rows, SMALL_INPUT_BYTES)


def is_parquet_scan(rows: DataFrame) -> bool:
    """Return True if the plan only projects and filters Parquet, making it cheap to recompute."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def fits_one_partition(rows: DataFrame) -> bool:
    """Return True if the combined inputs are no larger than Spark would assign to one task."""
    return estimate_input_bytes(rows) <= _SMALL_INPUTS_PER_PARTITION * _get_int_setting(
        rows, SMALL_INPUT_BYTES
    )


def repartition_to_cores(rows: DataFrame) -> DataFrame:
    """Repartition a single-task input across all cores before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_cores) if fits_one_partition(rows) else rows


@contextmanager
def _sampled(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield a uniform sample of bounded size and the number of sampled rows per chunk.

    The input is scanned once at the maximum sampling rate that could be needed, then downsampled.
    """
    min_chunk_rows = _get_int_setting(rows, MIN_CHUNK_ROWS)
    per_chunk = min(SAMPLES_PER_CHUNK, min_chunk_rows)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_size = per_chunk * min(CHUNKS_PER_PARTITION * num_partitions, MAX_CHUNKS)
    sampled_df = rows.sample(fraction=per_chunk / min_chunk_rows, seed=0).persist()
    try:
        yield sampled_df.sample(
            fraction=target_size / max(sampled_df.count(), target_size), seed=1 << 32
        ), per_chunk
    finally:
        sampled_df.unpersist()


def is_sampled(rows: DataFrame) -> Column:
    """Return a predicate that samples at the maximum rate, for use within an existing scan."""
    min_chunk_rows = _get_int_setting(rows, MIN_CHUNK_ROWS)
    return F.rand(seed=0) < SAMPLES_PER_CHUNK / min_chunk_rows


@dataclass(frozen=True)
class Sample:
    """A sample of narrow columns, capped at approximately ``SAMPLES_PER_CHUNK * MAX_CHUNKS`` rows.

    A job that runs several windows and joins on the same table shares one sample between them,
    so sampling takes a single scan.
    """

    rows: pa.Table
    schema: StructType
    per_chunk: int

    @classmethod
    def of(cls, rows: DataFrame) -> Sample | None:
        """Sample the input, or return None if it is too small to need sampling."""
        if is_small(rows):
            return None
        with _sampled(rows) as (sample, per_chunk):
            return cls(sample.toArrow(), rows.schema, per_chunk)

    @classmethod
    def of_drawn(cls, sampled_df: DataFrame, row_count: int) -> Sample:
        """Sample a large input from the ``row_count`` stored rows selected by :func:`is_sampled`."""
        per_chunk = min(SAMPLES_PER_CHUNK, _get_int_setting(sampled_df, MIN_CHUNK_ROWS))
        num_partitions = int(
            sampled_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_size = per_chunk * min(CHUNKS_PER_PARTITION * num_partitions, MAX_CHUNKS)
        downsampled_df = sampled_df.sample(
            fraction=target_size / max(row_count, target_size), seed=1 << 32
        )
        return cls(downsampled_df.toArrow(), sampled_df.schema, per_chunk)

    def hot_groups(self, keys: Sequence[str]) -> pa.Table:
        """Return the keys that span more than one chunk, with the chunk count in ``chunks``."""
        groups = self.rows.group_by(list(keys)).aggregate([([], "count_all")])
        num_chunks = pc.divide(
            pc.add(groups["count_all"], self.per_chunk - 1), self.per_chunk
        )
        key_chunks = groups.select(list(keys)).append_column(
            "chunks", num_chunks.cast(pa.int32())
        )
        return key_chunks.filter(pc.greater(num_chunks, 1))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], sample: Sample | None = None
) -> DataFrame | None:
    """Return the keys that span multiple chunks and their ``chunks`` count, or None if none do.

    The result is a fixed local table, so retried tasks all see the same keys.
    """
    sample = sample or Sample.of(rows.select(*keys))
    if sample is None or not (hot_keys := sample.hot_groups(keys)):
        return None
    schema = StructType([sample.schema[key] for key in keys]).add("chunks", "integer")
    return rows.sparkSession.createDataFrame(hot_keys, schema)


@dataclass(frozen=True)
class ChunkBoundaries:
    """Range boundaries that split a table's hot keys into consecutive chunks.

    ``place`` is a row's composite sort key: its group and its order within that group. ``bounds``
    is the sorted array of ``size`` boundary keys, searched only for rows matching ``may_be_hot``.
    """

    place: Column
    bounds: Column
    size: int
    may_be_hot: Column

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column],
        shared_sample: Sample | None = None,
    ) -> ChunkBoundaries | None:
        """Return a boundary per full chunk of a group's sampled rows, or None if there are none."""
        if is_small(rows) or shared_sample and not shared_sample.hot_groups(keys):
            return None
        # Compare by hash first for speed; the group keys are only compared when the hashes match.
        key_hash = F.xxhash64(*keys)
        order_cols = [
            column.alias(f"rank_{index}") for index, column in enumerate(order)
        ]
        sort_key = F.struct(
            key_hash.alias("hash"), F.struct(*keys).alias("group"), *order_cols
        )
        source_df = (
            rows.sparkSession.createDataFrame(shared_sample.rows, shared_sample.schema)
            if shared_sample
            else rows
        )
        sort_keys_df = source_df.select(sort_key.alias("place"))
        sample_context = (
            nullcontext((sort_keys_df, shared_sample.per_chunk))
            if shared_sample
            else _sampled(sort_keys_df)
        )
        over_clause = "OVER (PARTITION BY place.group ORDER BY place)"
        with sample_context as (sample, per_chunk):
            is_boundary = f"row_number() {over_clause} % {per_chunk} = 0"
            bounds_df = (
                sample.withColumn("is_cut", F.expr(is_boundary))
                .filter("is_cut")
                .orderBy("place")
            )
            boundaries = bounds_df.select(
                "place.hash", F.to_json("place", _LOSSLESS_JSON_OPTIONS).alias("json")
            ).collect()
        if not boundaries:
            return None
        bounds_json = F.lit("[" + ",".join(row.json for row in boundaries) + "]")
        bounds = F.from_json(
            bounds_json,
            ArrayType(sort_keys_df.schema["place"].dataType),
            _LOSSLESS_JSON_OPTIONS,
        )
        return cls(
            sort_key,
            bounds,
            len(boundaries),
            key_hash.isin(sorted({row.hash for row in boundaries})),
        )

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a chunk ID that increases in sort order within a hot key and is null for other keys."""
        sort_key = F.col("_place")

        def bisect(index: Column, step: Column) -> Column:
            is_after_boundary = F.try_element_at(self.bounds, index + step) < sort_key
            return F.when(is_after_boundary, index + step).otherwise(index)

        def to_chunk_id(index: Column) -> Column:
            # Between two groups' boundaries are the last chunk of one and the first of the next.
            last_id, first_id = index * 2, index * 2 + 1
            in_first, in_last = (
                self.group_of(n) == sort_key["group"] for n in (first_id, last_id)
            )
            return F.when(in_first, first_id).when(in_last, last_id)

        steps = F.lit([1 << bit for bit in reversed(range(self.size.bit_length()))])
        chunk_id = F.when(
            sort_key.isNotNull(), F.aggregate(steps, F.lit(0), bisect, to_chunk_id)
        )
        keyed_df = rows.withColumn("_place", F.when(self.may_be_hot, self.place))
        return keyed_df.withColumn(name, chunk_id).drop("_place")

    def group_of(self, chunk_id: Column) -> Column:
        """Return the hot key that ``chunk_id`` belongs to."""
        return F.get(self.bounds, F.shiftright(chunk_id - 1, 1))["group"]
