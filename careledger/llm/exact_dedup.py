"""Exact deduplication with a two-pass Bloom filter.

In the first pass, each task records which bits its texts set and which they set more than once.
Merging these partial filters gives the bits set more than once globally. In the second pass, a row
whose bits are not all among them is guaranteed unique and skips the shuffle. The remaining rows are
grouped by their full SHA-256 digest, so false positives affect performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm import corpus
from careledger.llm.batches import to_list_array
from careledger.llm.running import stripe_count
from careledger.operators import bloom
from careledger.operators.joins import skew_left_join
from careledger.storage import ScratchSpace

_PARTIAL_FILTER_SCHEMA = (
    "segment long, places array<int>, seen array<long>, twice array<long>"
)
_MAX_SEGMENT_WORDS = 1 << 22
_BATCHES_PER_CHUNK = 50


def mark_copies(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Byte-identical texts form a duplicate group, in which the largest ``doc_id`` is kept. Null and
    empty texts form one group. Rows are deduplicated by id, null ids are dropped, other columns
    are ignored and empty input returns no rows (see ``corpus``).
    """
    scratch = ScratchSpace(docs.sparkSession, "exact-dedup")
    digests = scratch.materialise(
        corpus.select_texts(docs).select(
            "doc_id", F.sha2("text", 256).alias("text_sha256")
        )
    )
    candidates, unique = build_duplicate_filter(digests, "text_sha256").split(
        digests, "text_sha256"
    )
    groups = scratch.materialise(
        candidates.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return (
        skew_left_join(candidates, groups, ["text_sha256"], row_id=["doc_id"])
        .unionByName(singletons)
        .selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop the duplicates flagged by :func:`mark_copies`, preserving all columns."""
    return corpus.exclude_documents(docs, mark_copies(docs).filter("NOT kept"))


def build_duplicate_filter(df: DataFrame, key: str) -> bloom.BloomFilter:
    """Build a Bloom filter containing every duplicated value of ``key``.

    A filter over all values grows with the table, so it is split into segments distributed across
    the executors. Tasks shuffle partial filters for each segment instead of rows. Words that cannot
    contain a duplicate are dropped before the filter is folded for broadcast.
    """
    num_words = bloom.required_word_count(df.count(), keys_per_word=1)
    key_hash = F.xxhash64(key)
    width = min(-(-num_words // stripe_count(df)), _MAX_SEGMENT_WORDS)
    words = (
        df.select(
            bloom.word_index(key_hash, num_words).alias("word"),
            bloom.bit_mask(key_hash).alias("bits"),
        )
        .mapInArrow(
            partial(_build_partial_filters, width=width), _PARTIAL_FILTER_SCHEMA
        )
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(
            partial(_merge_partial_filters, width=width), "word long, bits long"
        )
    )
    return bloom.BloomFilter(
        ScratchSpace(df.sparkSession, "bloom").materialise(words), num_words
    )


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the word offsets, bits set and bits set more than once for each chunk and segment."""
    for chunk in batched(filter(len, batches), _BATCHES_PER_CHUNK):
        table = pa.Table.from_batches(chunk).sort_by("word")
        words, starts = np.unique(table["word"].to_numpy(), return_index=True)
        bits = table["bits"].to_numpy()
        repeated_bits = np.zeros_like(words)
        for bit in range(64):
            repeated_bits |= (np.add.reduceat(bits >> bit & 1, starts) > 1).astype(
                np.int64
            ) << bit
        segments, counts = np.unique(words // width, return_counts=True)
        yield pa.record_batch(
            {
                "segment": segments,
                "places": to_list_array((words % width).astype(np.int32), counts),
                "seen": to_list_array(np.bitwise_or.reduceat(bits, starts), counts),
                "twice": to_list_array(repeated_bits, counts),
            }
        )


def _merge_partial_filters(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial filters one segment at a time, yielding words that may contain a duplicate."""
    partial_filters = (row for batch in batches for row in zip(*batch.columns))
    for segment, segment_filters in groupby(
        partial_filters, lambda row: row[0].as_py()
    ):
        seen_bits, repeated_bits = np.zeros((2, width), np.int64)
        for _, *columns in segment_filters:
            offsets, partial_seen, partial_repeated = (
                column.values.to_numpy() for column in columns
            )
            repeated_bits[offsets] |= partial_repeated | (
                seen_bits[offsets] & partial_seen
            )
            seen_bits[offsets] |= partial_seen
        offsets = np.flatnonzero(
            np.bitwise_count(repeated_bits.view(np.uint64)) >= bloom.SECTORS
        )
        yield pa.record_batch(
            {"word": segment * width + offsets, "bits": repeated_bits[offsets]}
        )
