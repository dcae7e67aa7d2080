"""Substring deduplication using a sliding window of sentences.

Every minimal span of consecutive sentences that meets the length thresholds is hashed. Hashes are
joined across the corpus, and a sentence is removed if it is part of a span that occurred earlier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careledger.llm import corpus
from careledger.llm.batches import (
    hash_items,
    limit_arrow_batch_size,
    splitmix64,
    counts_to_offsets,
    slice_batches,
    expand_run_lengths,
)
from careledger.llm.repeats import remove_duplicate_spans, find_duplicate_spans
from careledger.operators.skew import repartition_to_cores
from careledger.storage import ScratchSpace

# A sentence ends at a newline, a CJK terminator, or terminal punctuation followed by whitespace.
_CLOSERS = r"""["')\]”’»]*+"""
SENTENCE = re.compile(
    rf"(?=\S)(?:[^.!?。！？\n]++|[.!?]++{_CLOSERS}(?=\S))*+[.!?。！？]*+{_CLOSERS}"
)


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds that make a span eligible for deduplication.

    A span must meet both the ``sentences`` and ``words`` minimums, or reach ``long_words`` words in
    fewer sentences. The word minimum prevents removing short sentences that match by chance, such
    as "Yes. No. Why?".
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 30

    def shortest_ends(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the end of the shortest eligible span from each sentence; may be out of bounds."""
        word_offsets = counts_to_offsets(word_counts)
        min_ends = np.maximum(
            np.arange(len(word_counts)) + self.sentences,
            np.searchsorted(word_offsets, word_offsets[:-1] + self.words),
        )
        return np.minimum(
            min_ends, np.searchsorted(word_offsets, word_offsets[:-1] + self.long_words)
        )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text`` and deduplication statistics.

    A sentence is removed if it is part of an eligible span that also occurs earlier in the same
    document or in one with a smaller id. Whitespace is normalised before comparing sentences. See
    ``repeats.remove_duplicate_spans`` for the other output columns.

    Null text becomes an empty string. Rows with the same id are treated as one document, rows with
    a null id are dropped, other columns are ignored and empty input returns no rows (see
    ``corpus``).
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_spans(batch, rule) for batch in slice_batches(batches))

    texts = corpus.select_texts(docs)
    schema = "doc_id long, start int, end int, fingerprint long"
    with ScratchSpace(docs.sparkSession, "sentence-dedup") as scratch:
        spans = scratch.materialise(
            limit_arrow_batch_size(repartition_to_cores(texts)).mapInArrow(
                hash_spans, schema
            )
        )
        return remove_duplicate_spans(
            texts, find_duplicate_spans(spans, scratch), SENTENCE
        )


def _spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Fingerprint the shortest eligible span starting at each sentence, and ending at each.

    Together these cover every longer eligible span, so longer spans do not need to be hashed.
    """
    sentences_by_doc = [SENTENCE.findall(text) for text in batch["text"].to_pylist()]
    sentences = [
        " ".join(sentence.split()).encode()
        for doc_sentences in sentences_by_doc
        for sentence in doc_sentences
    ]
    word_counts = np.array(
        [sentence.count(b" ") + 1 for sentence in sentences], np.int64
    )
    doc_indices, positions = expand_run_lengths(
        np.array([len(doc_sentences) for doc_sentences in sentences_by_doc])
    )

    num_sentences = len(sentences)
    indices = np.arange(len(sentences))
    starts = np.concatenate(
        [indices, num_sentences - rule.shortest_ends(word_counts[::-1])]
    )
    ends = np.concatenate([rule.shortest_ends(word_counts), num_sentences - indices])
    in_bounds = (starts >= 0) & (ends <= num_sentences)
    starts, ends = np.divmod(
        np.unique(starts[in_bounds] * (num_sentences + 1) + ends[in_bounds]),
        num_sentences + 1,
    )
    in_same_doc = doc_indices[starts] == doc_indices[ends - 1]
    starts, lengths = starts[in_same_doc], (ends - starts)[in_same_doc]

    hashes = hash_items(sentences)
    fingerprints = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        active_spans = np.flatnonzero(lengths > offset)
        fingerprints[active_spans] = splitmix64(
            fingerprints[active_spans] ^ hashes[starts[active_spans] + offset]
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices[starts]),
            "start": positions[starts].astype(np.int32),
            "end": (positions[starts] + lengths).astype(np.int32),
            "fingerprint": fingerprints.view(np.int64),
        }
    )
