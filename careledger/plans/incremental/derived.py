"""An incrementally maintained daily view that handles late and out-of-order input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from careledger.functions.calendar import day_key, key_or_undated
from careledger.sinks.publication import Batch
from careledger.sinks.tables import StoredTable


class IncrementalDailyView:
    """Stores the rows ``received`` so far and a derived ``result``, both partitioned by ``day``.

    ``derive`` must compute each day's result from that day's rows alone and preserve the ``day``
    column, so a batch recomputes only the affected partitions. History is stored in these tables
    rather than in streaming state, so no watermark is needed and late rows are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        date: Column,
        derive: Callable[[DataFrame], DataFrame],
    ):
        self.received = StoredTable(spark, f"{root}/received", key="day")
        self.result = StoredTable(spark, f"{root}/result", key="day")
        self._day = key_or_undated(day_key(date))
        self._derive = derive

    def absorb(self, rows: DataFrame, batch: Batch) -> None:
        """Ingest a batch idempotently. A replay only completes the steps that did not commit."""
        if self.result.manifest().holds(batch):
            return
        keyed_rows = rows.withColumn("day", self._day)
        appended = self.received.append(keyed_rows, batch)
        affected_days = (
            self.received.keys_of(keyed_rows)
            if appended is None
            else [p.dataset for p in appended]
        )
        self.result.append(
            self._derive(self.received.read(affected_days)),
            batch,
            replacing=affected_days,
        )
        self.received.compact()

    def read(self) -> DataFrame:
        """Return the current result for all days."""
        return self.result.read().drop("day")
