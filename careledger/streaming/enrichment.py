"""Join a stream of bookings with a stream of agenda entries, regardless of arrival order.

A stream-stream outer join requires a watermark and cannot retract an unmatched row once emitted.
Here both sides are persisted in a table, so a match may arrive arbitrarily late. The output is
append-only and each micro-batch writes only its new pairs: a booking matched in a later batch keeps
its unmatched row, which is filtered out at read time once a matched row exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.columns import union_by_name
from careledger.operators.joins import (
    having_partner,
    prune_to_batch_keys,
    bloom_anti_join,
)
from careledger.plans.appointments.detail import (
    PAIR_COLUMNS,
    prepare_agenda_for_join,
    join_with_agenda,
)
from careledger.plans.appointments.inputs import clean_report
from careledger.sinks.publication import Batch
from careledger.sinks.tables import StoredTable
from careledger.storage import ScratchSpace
from careledger.streaming.runner import StreamJob

_MATCH_STATE_EXPR = """CASE WHEN agenda_row_ord IS NOT NULL THEN 'matched'
                 WHEN booking_id IS NULL THEN 'without_id' ELSE 'waiting' END AS state"""


def enrichment_stream(bookings: DataFrame, agenda: DataFrame, root: str) -> StreamJob:
    """Maintain a left join of the bookings with the agenda rows received so far."""
    spark = bookings.sparkSession
    received = StoredTable(spark, f"{root}/received", key="side", gather=False)
    enriched = StoredTable(spark, f"{root}/result", key="state", gather=False)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with ScratchSpace(spark, "enrichment") as scratch:
            new_df = scratch.materialise(batch_df)
            # Commit the result first, while `received` still contains only earlier batches.
            if not enriched.manifest().holds(batch):
                pairs = _join_incremental(
                    new_df,
                    prune_to_batch_keys(
                        received.read_or_empty(new_df), new_df, "booking_id"
                    ),
                )
                enriched.append(pairs, batch)
            # Cluster by id so that a later batch's id range filter skips most row groups.
            received.append(
                new_df.dropna(subset="booking_id").orderBy("side", "booking_id"), batch
            )
        received.compact()
        enriched.compact()

    def read_result() -> DataFrame:
        matched = enriched.read(["matched"]).select("row_ord")
        unmatched = bloom_anti_join(enriched.read(["waiting"]), matched, "row_ord")
        return (
            enriched.read(["matched", "without_id"])
            .unionByName(unmatched)
            .select(*PAIR_COLUMNS)
        )

    combined = union_by_name(
        clean_report(bookings, ["row_ord", "booking_id"]).withColumn(
            "side", F.lit("bookings")
        ),
        prepare_agenda_for_join(agenda).withColumn("side", F.lit("agenda")),
    )
    return StreamJob(combined, root, process_batch, read_result)


def _select_bookings(df: DataFrame) -> DataFrame:
    return df.filter("side = 'bookings'").select("row_ord", "booking_id")


def _select_agenda(df: DataFrame) -> DataFrame:
    return df.filter("side = 'agenda'").drop("side", "row_ord")


def _filter_matching_bookings(bookings: DataFrame, new_df: DataFrame) -> DataFrame:
    return having_partner(
        bookings, _select_agenda(new_df), ["booking_id"], row_id=["row_ord"]
    )


def _join_incremental(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Join new bookings with all agenda rows, and existing bookings with new agenda rows."""
    new_pairs = join_with_agenda(
        _select_bookings(new_df), _select_agenda(new_df.unionByName(existing_df))
    )
    late_matches = join_with_agenda(
        _filter_matching_bookings(_select_bookings(existing_df), new_df),
        _select_agenda(new_df),
    )
    return new_pairs.unionByName(late_matches).selectExpr(
        *PAIR_COLUMNS, _MATCH_STATE_EXPR
    )
