"""Streaming appointment reports over raw bookings, which may be out of order or arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.plans.appointments.detail import has_visit_type_error
from careledger.plans.appointments.inputs import clean_report
from careledger.plans.appointments.services import map_services
from careledger.plans.appointments.slots import select_slot_columns, slot_labels
from careledger.plans.incremental.derived import IncrementalDailyView
from careledger.plans.incremental.summaries import build_incremental_summary
from careledger.sinks.publication import Batch
from careledger.sinks.tables import StoredTable
from careledger.streaming.runner import StreamJob


def summary_stream(
    bookings: DataFrame, agenda: DataFrame, services: DataFrame, root: str
) -> StreamJob:
    """Maintain the summary incrementally, recomputing the days affected by each micro-batch."""
    summary = build_incremental_summary(agenda, services, root)
    return StreamJob(bookings, root, summary.absorb, summary.read)


def rebooking_stream(bookings: DataFrame, root: str) -> StreamJob:
    """Maintain each booking's slot label, updating it when an earlier booking arrives late."""
    view = IncrementalDailyView(
        bookings.sparkSession,
        root,
        F.col("appt_date"),
        lambda df: slot_labels(df, "day"),
    )
    return StreamJob(select_slot_columns(bookings), root, view.absorb, view.read)


def booking_exceptions(bookings: DataFrame, services: DataFrame) -> DataFrame:
    """Return one row per cleaned booking and failed ``audit`` (``unmapped`` or ``visit_type``)."""
    failed_audits = F.array(
        F.when(F.col("incomplete"), "unmapped"),
        F.when(has_visit_type_error(), "visit_type"),
    )
    audited = map_services(bookings, services).withColumn(
        "audit", F.explode(failed_audits)
    )
    return audited.filter("audit IS NOT NULL").select(
        "row_ord", "audit", "booking_id", "site", "service", "visit_type"
    )


def audit_stream(bookings: DataFrame, services: DataFrame, root: str) -> StreamJob:
    """Append the audit exceptions of incoming bookings to a table."""
    table = StoredTable(
        bookings.sparkSession, f"{root}/result", key="audit", gather=False
    )
    columns = ["row_ord", "booking_id", "site", "service", "visit_type", "patient_id"]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(booking_exceptions(batch_df, services), batch)
        table.compact()

    return StreamJob(clean_report(bookings, columns), root, process_batch, table.read)
