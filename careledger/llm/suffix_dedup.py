"""Passage deduplication with a word-level sparse suffix array.

For each window of ``min_words`` words, only the suffix at its *minimiser* is indexed: the position
whose first ``seed_words`` words (the seed) have the smallest hash. Selection depends only on
content, so identical windows select the same position. About one position in sixteen is selected.

Suffixes with a repeated seed are sorted. Matches are extended to the right by comparing adjacent
suffixes, and to the left by doing the same with the preceding words. A window is a duplicate if
the seed and its two extensions cover it. Comparisons are limited to the window length; a longer
passage is the union of its windows.

A seed that is too frequent for one task is salted into slices that are sorted separately. First
occurrences are then compared across slices by fingerprint, so salting does not change the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm import corpus
from careledger.llm.batches import (
    hash_items,
    splitmix64,
    rolling_hashes,
    slice_batches,
    expand_run_lengths,
)
from careledger.llm.repeats import remove_duplicate_spans, find_duplicate_spans
from careledger.operators.bloom import prefilter_by_keys
from careledger.operators.joins import skew_left_join
from careledger.operators.skew import repartition_to_cores
from careledger.storage import ScratchSpace

WORD = re.compile(r"[^ \t-\r]+")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 20, slice_rows: int = 512
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text`` and duplication details.

    A word is removed if it is part of ``min_words`` consecutive words that occur earlier in the
    same document or in one with a smaller id, so a periodic text keeps only its first period. Words
    are split on ASCII whitespace, ignoring its kind and amount. For the other columns, see
    ``repeats.remove_duplicate_spans``. ``seed_words`` and ``slice_rows`` affect only performance.

    Null text becomes an empty string. Rows that share an id count as one document, rows with a null
    id are dropped, extra columns are ignored and empty input returns no rows (see ``corpus``).
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("a seed must have from one word to min_words")
    texts = corpus.select_texts(docs)
    matcher = _WindowMatcher(min_words, seed_words)
    with ScratchSpace(docs.sparkSession, "suffix-dedup") as scratch:
        minimisers = scratch.materialise(
            corpus.encode_utf8(repartition_to_cores(texts)).mapInArrow(
                matcher.minimisers,
                "doc_id long, position int, left int, right int, seed long",
            )
        )
        repeated_minimisers = scratch.materialise(
            _with_repeated_seed(minimisers, slice_rows, scratch)
        )
        matches = scratch.materialise(
            corpus.inner_join_findings(corpus.encode_utf8(texts), repeated_minimisers)
            .mapInArrow(
                matcher.suffixes,
                "doc_id long, position int, seed long, slice long, before binary, after binary",
            )
            .repartition("slice")
            .sortWithinPartitions("slice", "after")
            .mapInArrow(
                matcher.matches,
                "doc_id long, start int, end int, later boolean, fingerprint long",
            )
        )
        within_slice_spans = matches.filter("fingerprint IS NULL").drop("fingerprint")
        cross_slice_spans = find_duplicate_spans(
            matches.filter("fingerprint IS NOT NULL"), scratch
        )
        return remove_duplicate_spans(
            texts, within_slice_spans.unionByName(cross_slice_spans), WORD
        )


def _with_repeated_seed(
    minimisers: DataFrame, slice_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Collect minimisers with a repeated seed by document. ``slice`` is the seed unless salted."""
    seed_counts = scratch.materialise(
        minimisers.groupBy("seed").count().filter("count > 1")
    )
    candidates = prefilter_by_keys(minimisers, seed_counts, "seed")
    salt = F.pmod(F.hash("doc_id", "position"), F.ceil(F.col("count") / slice_rows))
    slice_id = F.when(F.col("count") > slice_rows, F.xxhash64("seed", salt)).otherwise(
        F.col("seed")
    )
    minimiser_struct = F.struct(
        "position", "left", "right", "seed", slice_id.alias("slice")
    )
    return (
        skew_left_join(candidates, seed_counts, ["seed"], row_id=["doc_id", "position"])
        .filter("count IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.collect_list(minimiser_struct).alias("chosen"))
    )


@dataclass(frozen=True)
class _WindowMatcher:
    """Executor-side matching for windows of ``length`` words with seeds of ``seed`` words."""

    length: int
    seed: int

    @property
    def reach(self) -> int:
        """Number of words in a window, excluding its seed."""
        return self.length - self.seed

    def minimisers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each minimiser and how far its windows extend ``left`` and ``right`` of the seed."""
        for batch in slice_batches(batches, 1 << 19):
            word_hashes = [
                hash_items(text.split()) for text in batch["text"].to_pylist()
            ]
            word_counts = np.array([len(hashes) for hashes in word_hashes])
            doc_indices, positions = expand_run_lengths(word_counts)
            seeds = splitmix64(rolling_hashes(np.concatenate(word_hashes), self.seed))
            window_starts = np.flatnonzero(
                positions + self.length <= word_counts[doc_indices]
            )
            window_argmins = _sliding_argmin(seeds, self.reach + 1)[window_starts]
            seed_indices, first_windows, window_counts = np.unique(
                window_argmins, return_index=True, return_counts=True
            )
            left = seed_indices - window_starts[first_windows]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices[seed_indices]),
                    "position": positions[seed_indices].astype(np.int32),
                    "left": left.astype(np.int32),
                    "right": (self.reach - left + window_counts - 1).astype(np.int32),
                    "seed": seeds[seed_indices].view(np.int64),
                }
            )

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the words ``before`` (reversed) and ``after`` each selected seed as 32-bit codes."""
        for batch in slice_batches(batches):
            codes = [
                hash_items(text.split()).astype(">u4")
                for text in batch["text"].to_pylist()
            ]
            doc_indices = pc.list_parent_indices(batch["chosen"])
            positions, left, right, seeds, slice_ids = (
                batch["chosen"].flatten().flatten()
            )
            extents = list(
                zip(
                    *(
                        array.to_pylist()
                        for array in (doc_indices, positions, left, right)
                    )
                )
            )
            before = [
                codes[i][pos - n_left : pos][::-1].tobytes()
                for i, pos, n_left, _ in extents
            ]
            after = [
                codes[i][pos + self.seed :][:n_right].tobytes()
                for i, pos, _, n_right in extents
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "position": positions,
                    "seed": seeds,
                    "slice": slice_ids,
                    "before": pa.array(before, pa.binary()),
                    "after": pa.array(after, pa.binary()),
                }
            )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans within each slice, and the windows to compare across slices."""
        for batch in _align_batches_to_slices(batches):
            first_mask, later_mask, shared_mask = self._classify(batch)
            for mask, is_later in (
                (later_mask, True),
                (first_mask & shared_mask, False),
            ):
                row_indices = np.flatnonzero(mask.any(axis=1))
                max_left = self.reach - mask[row_indices, ::-1].argmax(axis=1)
                yield self._spans(
                    batch,
                    row_indices,
                    max_left,
                    mask[row_indices].argmax(axis=1),
                    is_later,
                )
            is_salted = batch["slice"].to_numpy() != batch["seed"].to_numpy()
            salted = batch.filter(is_salted)
            row_indices, offsets = np.nonzero(first_mask[is_salted])
            yield self._spans(
                salted,
                row_indices,
                offsets,
                offsets,
                False,
                self._fingerprints(salted)[row_indices, offsets],
            )

    def _classify(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return masks of first, later and shared windows, indexed by suffix and left offset."""
        (before, left), (after, right) = self._codes(batch["before"]), self._codes(
            batch["after"]
        )
        slice_ids = batch["slice"].to_numpy()
        left_order = pc.sort_indices(
            batch, [("slice", "ascending"), ("before", "ascending")]
        )
        left_order = left_order.to_numpy()
        right_lcp = _common_prefix_lengths(after, slice_ids)
        left_lcp = _common_prefix_lengths(before[left_order], slice_ids[left_order])
        left_rank = np.argsort(left_order)
        corpus_order = np.lexsort(
            [batch["position"].to_numpy(), batch["doc_id"].to_numpy()]
        )

        first_mask, later_mask, shared_mask = masks = np.zeros(
            (3, len(batch), self.reach + 1), bool
        )
        for offset in range(self.reach + 1):
            row_indices = corpus_order[
                (left[corpus_order] >= offset)
                & (right[corpus_order] >= self.reach - offset)
            ]
            right_group = np.cumsum(right_lcp < self.reach - offset)[row_indices]
            left_group = np.cumsum(left_lcp < offset)[left_rank[row_indices]]
            groups = np.unique_all(right_group * (len(batch) + 1) + left_group)
            first_mask[row_indices[groups.indices], offset] = True
            later_mask[row_indices, offset] = ~first_mask[row_indices, offset]
            shared_mask[row_indices, offset] = groups.counts[groups.inverse_indices] > 1
        return masks

    def _codes(self, column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a column of word codes into a zero-padded matrix and unpadded row lengths."""
        lengths = pc.binary_length(column).to_numpy() // 4
        padded = np.zeros((len(column), self.reach), np.uint32)
        padded[expand_run_lengths(lengths)] = np.frombuffer(
            b"".join(column.to_pylist()), ">u4"
        )
        return padded, lengths

    def _fingerprints(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a hash of every window, indexed by suffix and left offset from the seed."""
        position_bits = np.arange(self.reach, dtype=np.uint64) << 32

        def hash_prefixes(column_name: str, salt: int) -> np.ndarray:
            terms = splitmix64(self._codes(batch[column_name])[0] | position_bits, salt)
            return np.cumulative_sum(terms, axis=1, include_initial=True).view(np.int64)

        seeds = batch["seed"].to_numpy()[:, None]
        return seeds + hash_prefixes("before", 0) + hash_prefixes("after", 1)[:, ::-1]

    def _spans(
        self,
        batch: pa.RecordBatch,
        row_indices: np.ndarray,
        max_left: np.ndarray,
        min_left: np.ndarray,
        is_later: bool,
        fingerprints: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Build one span per selected suffix, covering its windows between the two left offsets."""
        positions = batch["position"].to_numpy()[row_indices]
        null_fingerprints = pa.nulls(len(row_indices), pa.int64())
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": (positions - max_left).astype(np.int32),
                "end": (positions - min_left + self.length).astype(np.int32),
                "later": np.full(len(row_indices), is_later),
                "fingerprint": (
                    null_fingerprints if fingerprints is None else fingerprints
                ),
            }
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` values, leftmost on ties."""
    minima = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _common_prefix_lengths(codes: np.ndarray, slice_ids: np.ndarray) -> np.ndarray:
    """Return each sorted row's common prefix length with the previous row; -1 at a slice start."""
    prefix_lengths = np.logical_and.accumulate(codes[1:] == codes[:-1], axis=1).sum(
        axis=1
    )
    return np.concatenate(
        [[-1], np.where(slice_ids[1:] == slice_ids[:-1], prefix_lengths, -1)]
    )


def _align_batches_to_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no slice is split across batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        slice_ids = batch["slice"].to_numpy()
        last_slice_start = int(np.searchsorted(slice_ids, slice_ids[-1]))
        pending = [batch.slice(last_slice_start)]
        if last_slice_start:
            yield batch.slice(0, last_slice_start)
    yield from pending
