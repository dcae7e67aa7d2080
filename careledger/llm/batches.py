"""Array helpers for tasks that process Arrow batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD = 512
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MiB unless a size is already configured.

    Spark's default buffers 10,000 documents in both the JVM and the Python worker.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, str(4 << 20))
    return df


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` each, to bound a task's array sizes."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD
        )
        slice_ids = (
            (cumulative_bytes - 1)
            * max(round(cumulative_bytes[-1] / target_bytes), 1)
            // cumulative_bytes[-1]
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)
    release_memory()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with SplitMix64 using the given seed."""
    values = values + np.uint64((seed + 1) * int(_GOLDEN_RATIO) % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_items(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        window_hashes *= _GOLDEN_RATIO
        window_hashes += hashes[offset : offset + num_windows]
    return window_hashes
