"""Round-trip audit: parse formatted conversations into digests to compare with the source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careledger.llm.chat import ChatTemplate

_AUDIT_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
              formatted_chars long, valid boolean"""


def audit_round_trip(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return counts and digests of each conversation's parsed turns and text included in the loss.

    SHA-256 cannot be merged from partial results, so each conversation is processed by one task.
    Segments are sorted on disk and streamed, keeping only one turn in memory at a time.
    """
    schema = StructType.fromDDL(_AUDIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audit_rows = (
            {"conv_id": conv_id, **_digest_conversation(conv_segments, template)}
            for conv_id, conv_segments in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(audit_rows, 4096):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "part"
    )
    return sorted_segments.mapInArrow(audit_partition, schema)


def _digest_conversation(segments: Iterable[dict], template: ChatTemplate) -> dict:
    stats = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "valid": True}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()

    def record_segment(segment: dict) -> str:
        stats["formatted_chars"] += len(segment["text"])
        stats["valid"] &= segment["in_order"]
        if segment["loss"]:
            text = template.unescape(segment["text"])
            stats["loss_chars"] += len(text)
            loss_hash.update(text.encode())
        return segment["text"]

    for role, text in template.parse(map(record_segment, segments)):
        stats["n_turns"] += 1
        turns_hash.update(f"{role}\n{text}\n".encode())
    return stats | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
