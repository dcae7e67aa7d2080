"""A table that atomically replaces all rows for a key, such as a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.columns import union_by_name
from careledger.operators.joins import bloom_anti_join
from careledger.sinks.publication import Batch
from careledger.sinks.tables import MAX_SEGMENTS, StoredTable


class VersionedTable:
    """A merge-on-read table: each replacement appends rows and a versioned index entry per key.

    Readers filter out superseded versions, so write cost depends on batch size, not table size.
    The table is rewritten only once at least half of its index entries are superseded.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.log = StoredTable(spark, root, key="kind", gather=False)
        self.key = key

    def replace(
        self, rows: DataFrame, keys_df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Replace all rows for the given keys, clearing any key that has no new rows.

        Every row's key must be present in ``keys_df``.
        """
        index_df = (
            keys_df.select(self.key).distinct().withColumn("kind", F.lit("index"))
        )
        combined_df = union_by_name(rows.withColumn("kind", F.lit("rows")), index_df)
        self.log.append(
            combined_df.withColumn("version", F.lit(self.log.manifest().version + 1)),
            batch,
        )

    def read(self) -> DataFrame:
        """Return the rows of the latest version of each key."""
        return self._current(self.log.read(["rows"])).drop("kind", "version")

    def compact(self, max_pieces: int = MAX_SEGMENTS) -> None:
        """Compact small segments.

        If any were merged and at least half of the index entries are superseded, also purge the
        superseded versions.
        """
        if not self.log.compact(max_pieces):
            return
        if 2 * self._superseded().count() >= self.log.read(["index"]).count():
            self.log.overwrite(self._current(self.log.read()))

    def _superseded(self) -> DataFrame:
        versions = F.sort_array(F.collect_set("version")).alias("versions")
        versions_df = self.log.read(["index"]).groupBy(self.key).agg(versions)
        return versions_df.selectExpr(
            self.key, "explode(slice(versions, 1, size(versions) - 1)) version"
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        join_key = F.struct(self.key, "version").alias("_entry")
        superseded_df = self._superseded().select(join_key)
        return bloom_anti_join(
            rows.select("*", join_key), superseded_df, "_entry"
        ).drop("_entry")
