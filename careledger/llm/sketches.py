"""Word shingle sets and their similarity sketches.

Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches match
at a coordinate with probability equal to the sets' Jaccard similarity. The concentration bounds
are those of independent MinHash values, but the cost is O(t log t + n) instead of O(t n).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from careledger.llm import corpus
from careledger.llm.batches import (
    hash_items,
    to_list_array,
    splitmix64,
    counts_to_offsets,
    rolling_hashes,
    slice_batches,
)

BAND_WIDTH = 7
_EMPTY = np.iinfo(np.uint64).max
_DRAW_BITS = 44


def required_band_count(threshold: float, miss_rate: float) -> int:
    """Return the LSH band count that limits false negatives at ``threshold`` to ``miss_rate``."""
    band_match_prob = threshold**BAND_WIDTH
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob))
        if band_match_prob < 1
        else 1
    )


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = [hash_items(text.lower().split()) for text in texts]
    shingles = rolling_hashes(np.concatenate(word_hashes), width)

    def get_distinct_shingles(hashes: np.ndarray, start: int) -> np.ndarray:
        if len(hashes) < width:
            return rolling_hashes(hashes, max(len(hashes), 1))
        sorted_shingles = np.sort(shingles[start : start + len(hashes) - width + 1])
        return sorted_shingles[
            np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
        ]

    return list(
        map(
            get_distinct_shingles,
            word_hashes,
            counts_to_offsets([len(hashes) for hashes in word_hashes]),
        )
    )


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a sketch matrix with one row of ``size`` coordinates per set.

    Each pass hashes every element to a bin and a value, and each bin keeps its minimum. Earlier
    passes take precedence, so a sketch is complete once all its bins are filled. If bins are still
    empty after ``size`` passes, up to ``size`` more each assign all elements to one fixed bin.
    """
    sketches = np.full((len(sets), size), _EMPTY)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    empty_bins = np.full(len(sets), size)
    flat_sketches = sketches.reshape(-1)
    for pass_index in range(2 * size):
        if not len(elements):
            break
        hashes = splitmix64(elements, pass_index)
        bins = (
            ((hashes & 0xFFFFF) * size >> 20).astype(np.int64)
            if pass_index < size
            else pass_index - size
        )
        values = (hashes >> (64 - _DRAW_BITS)) | np.uint64(pass_index << _DRAW_BITS)
        np.minimum.at(flat_sketches, set_indices * size + bins, values)
        incomplete_sets = np.flatnonzero(empty_bins)
        empty_bins[incomplete_sets] = (sketches[incomplete_sets] == _EMPTY).sum(axis=1)
        is_active = empty_bins[set_indices] > 0
        elements = elements[is_active]
        set_indices = set_indices[is_active]
    return sketches


def sketch_table(texts: DataFrame, width: int, bands: int) -> DataFrame:
    """Return each text's ``doc_id``, shingle set ``size`` and ``digest``, and LSH bucket per band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"].to_pylist(), width)
            coordinates = similarity_sketches(sets, bands * BAND_WIDTH)
            positional_hashes = splitmix64(
                coordinates + splitmix64(np.arange(bands * BAND_WIDTH, dtype=np.uint64))
            )
            buckets = (
                positional_hashes.reshape(-1, BAND_WIDTH).sum(axis=1).view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(members) for members in sets],
                    "digest": [xxhash.xxh3_128_digest(members) for members in sets],
                    "buckets": to_list_array(buckets, np.full(len(sets), bands)),
                }
            )

    schema = "doc_id long, size long, digest binary, buckets array<long>"
    return corpus.encode_utf8(texts).mapInArrow(sketch_batches, schema)


def build_shingle_table(texts: DataFrame, width: int) -> DataFrame:
    """Return each text's ``doc_id`` and full set of ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"].to_pylist(), width)
            shingles = to_list_array(
                np.concatenate(sets).view(np.int64), [len(members) for members in sets]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return corpus.encode_utf8(texts).mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    )
