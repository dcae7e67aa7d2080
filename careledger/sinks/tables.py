"""Parquet tables partitioned by period, day or bucket."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careledger.operators.joins import (
    prune_to_batch_keys,
    bloom_inner_join,
    bloom_anti_join,
)
from careledger.sinks.publication import Batch, Segment, Publication, new_run

MAX_SEGMENTS = 32


class StoredTable(Publication):
    """A Parquet table partitioned by its key. Filters on the key use partition pruning.

    Rows are repartitioned by key before writing, so each partition gets a few full-size files
    instead of one per task. A table with a few large partitions gets full-size files anyway, and
    can disable ``gather`` to avoid the shuffle.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str = "dataset", gather: bool = True
    ):
        super().__init__(spark, root, key)
        self.gather = gather

    def write(self, rows: DataFrame, names: Collection[str] = ()) -> list[Segment]:
        run_dir = new_run()
        partitioned_df = self._gather(rows, names) if self.gather else rows
        partitioned_df.write.partitionBy(self.key).parquet(f"{self.root}/{run_dir}")
        return self._partition_pieces(run_dir, rows.schema)

    def _scan(self, pieces: list[Segment], schema: StructType) -> DataFrame:
        return self._scan_partitions(pieces, schema, format="parquet")

    def read_or_empty(
        self, template_df: DataFrame, names: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``template_df``'s schema if absent."""
        return (
            self.read(names)
            if self.exists()
            else self._empty(template_df.schema.toNullable())
        )

    def keys_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values, bounded in number by the calendar or buckets."""
        return sorted(row[0] for row in rows.select(self.key).distinct().collect())

    def replace_matching(
        self, rows: DataFrame, delete_keys_df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Delete existing rows that match the single-column ``delete_keys_df`` and insert ``rows``.

        Only partitions that contain a deleted row are rewritten.
        """
        (join_key,), affected_partitions = delete_keys_df.columns, []
        if self.exists():
            candidates_df = prune_to_batch_keys(self.read(), delete_keys_df, join_key)
            affected_partitions = self.keys_of(
                bloom_inner_join(candidates_df, delete_keys_df, join_key)
            )
        if affected_partitions:
            rows = rows.unionByName(
                bloom_anti_join(
                    self.read(affected_partitions), delete_keys_df, join_key
                )
            )
        self.append(rows, batch, replacing=affected_partitions)

    def compact(self, max_pieces: int = MAX_SEGMENTS) -> bool:
        """Compact a partition's segments once a generation has more than ``max_pieces`` of them.

        Only segments of the same generation are merged, so write amplification is logarithmic and
        a long history is not rewritten every few batches. Returns True if any were merged.
        """
        base_manifest = self.manifest()
        segment_counts = Counter(
            (segment.dataset, segment.merges) for segment in base_manifest.pieces
        )
        candidates = [
            s
            for s in base_manifest.pieces
            if segment_counts[s.dataset, s.merges] > max_pieces
        ]
        if not candidates:
            return False
        generation = min(segment.merges for segment in candidates)
        to_compact = {segment for segment in candidates if segment.merges == generation}
        rows = self._read_pieces(to_compact)
        new_segments = [
            segment._replace(merges=generation + 1) for segment in self.write(rows)
        ]
        pruned_manifest = replace(
            base_manifest,
            pieces=[s for s in base_manifest.pieces if s not in to_compact],
        )
        self.commit(pruned_manifest, rows.schema, new_segments, replacing=())
        return True
