"""Write a stream to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from careledger.session import create_literal_df
from careledger.sinks.publication import Batch


@dataclass(frozen=True)
class StreamJob:
    """A streaming source with its micro-batch handler and result reader.

    Spark replays an unfinished batch with the same batch id, and the tables record the ids they
    have committed, so a restart neither loses nor duplicates data. The checkpoint is stored under
    ``root`` with the tables, because neither is valid without the other.
    """

    source: DataFrame
    root: str
    absorb: Callable[[DataFrame, Batch], None]
    read: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``.

        By default, the query processes all available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.source.writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(self._absorb_numbered).start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start().awaitTermination()
        try:
            return self.read()
        except FileNotFoundError:
            # No data has arrived yet, so write an empty batch to initialise the table schemas.
            self.absorb(
                create_literal_df(self.source.sparkSession, [], self.source.schema),
                Batch("empty"),
            )
            return self.read()

    def _absorb_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        self.absorb(batch_df, Batch("stream", batch_id))
