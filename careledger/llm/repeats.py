"""Duplicate span detection and removal, shared by the two passage deduplicators.

A span is a range of units (words or sentences) in a document. Occurrences are ordered by
``doc_id`` and then by position, and all but the first are flagged ``later``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careledger.llm import corpus
from careledger.llm.batches import slice_batches
from careledger.operators.bloom import prefilter_by_keys
from careledger.operators.joins import skew_left_join
from careledger.storage import ScratchSpace

_RESULT_SCHEMA = """doc_id long, text string, removed_chars long, shared_chars long,
              removed_spans array<struct<start: long, end: long>>"""


def find_duplicate_spans(spans: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return spans with a duplicate ``fingerprint``, flagging all but the first as ``later``.

    ``spans`` should already be materialised.
    """
    position = F.struct("doc_id", "start")
    duplicate_keys = scratch.materialise(
        spans.groupBy("fingerprint").count().where("count > 1")
    )
    candidates = prefilter_by_keys(spans, duplicate_keys, "fingerprint")
    groups = candidates.groupBy("fingerprint")
    first_occurrences = groups.agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    first_occurrences = scratch.materialise(first_occurrences.where("n > 1").drop("n"))
    return (
        skew_left_join(
            candidates, first_occurrences, ["fingerprint"], row_id=["doc_id", "start"]
        )
        .where("first IS NOT NULL")
        .select("doc_id", "start", "end", (position > F.col("first")).alias("later"))
    )


def remove_duplicate_spans(
    texts: DataFrame, spans: DataFrame, unit_pattern: re.Pattern
) -> DataFrame:
    """Remove the spans flagged ``later`` from each text, splitting units with ``unit_pattern``.

    Each unit is removed with its trailing whitespace. ``removed_spans`` holds code point offsets
    into the original text. ``shared_chars`` also counts first occurrences, which are retained.
    """
    span_list = F.collect_list(F.struct("start", "end", "later")).alias("spans")
    spans_by_doc = ScratchSpace(texts.sparkSession, "repeats").materialise(
        spans.groupBy("doc_id").agg(span_list)
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["spans"]
            )
            results = [
                {
                    "doc_id": doc_id,
                    **_remove_spans(text, doc_spans.values, unit_pattern),
                }
                for doc_id, text, doc_spans in rows
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return corpus.left_join_findings(texts, spans_by_doc).mapInArrow(
        deduplicate_batches, schema
    )


def _remove_spans(
    text: str, spans: pa.StructArray | None, unit_pattern: re.Pattern
) -> dict:
    if spans is None:
        return {
            "text": text,
            "removed_chars": 0,
            "shared_chars": 0,
            "removed_spans": [],
        }
    starts, ends, is_later = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten()
    )
    unit_offsets = np.array(
        [*(match.start() for match in unit_pattern.finditer(text)), len(text)]
    )
    removed = unit_offsets[_merge_intervals(starts[is_later], ends[is_later])]
    shared = unit_offsets[_merge_intervals(starts, ends)]
    retained_bounds = [0, *removed.ravel(), len(text)]
    return {
        "text": "".join(
            text[start:end]
            for start, end in zip(retained_bounds[::2], retained_bounds[1::2])
        ),
        "removed_chars": np.diff(removed).sum(),
        "shared_chars": np.diff(shared).sum(),
        "removed_spans": list(map(tuple, removed)),
    }


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals and return them as (start, end) rows."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.concatenate([[True], starts[1:] > ends[:-1]])[: len(starts)]
    return np.column_stack(
        [starts[is_new_interval], ends[np.roll(is_new_interval, -1)]]
    )
