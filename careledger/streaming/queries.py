"""Streaming queries over a data folder. Each processes all available files and returns its result.

Pass ``root`` to resume from an earlier run; otherwise the stream starts in a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.sources.tables import read_table, stream_table
from careledger.storage import new_scratch_folder
from careledger.streaming import appointments, deliveries, enrichment, extracts


def _resolve_root(spark: SparkSession, root: str | None) -> str:
    return root or new_scratch_folder(spark, "stream")


def stream_appointment_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the appointment summary, updated incrementally from a stream of bookings."""
    bookings = stream_table(spark, data_dir, "bookings")
    agenda, services = (
        read_table(spark, data_dir, name) for name in ("agenda", "services")
    )
    return appointments.summary_stream(
        bookings, agenda, services, _resolve_root(spark, root)
    ).catch_up()


def stream_slot_rebookings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return each booking's slot label, updated as late bookings arrive."""
    bookings = stream_table(spark, data_dir, "bookings")
    return appointments.rebooking_stream(
        bookings, _resolve_root(spark, root)
    ).catch_up()


def stream_agenda_enrich(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich a stream of bookings with a stream of agenda entries."""
    bookings, agenda = (
        stream_table(spark, data_dir, name) for name in ("bookings", "agenda")
    )
    return enrichment.enrichment_stream(
        bookings, agenda, _resolve_root(spark, root)
    ).catch_up()


def stream_booking_audits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the unmapped-service and visit-type exceptions found in a stream of bookings."""
    bookings = stream_table(spark, data_dir, "bookings")
    services = read_table(spark, data_dir, "services")
    return appointments.audit_stream(
        bookings, services, _resolve_root(spark, root)
    ).catch_up()


def stream_landed_reports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest booking reports as they arrive. A CSV supersedes the workbook in its folder."""
    files = stream_table(spark, data_dir, "report_files")
    return deliveries.landed_report_stream(files, _resolve_root(spark, root)).catch_up()


def stream_period_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish inpatient consultations to monthly partitions, including late-arriving rows."""
    consults = stream_table(spark, data_dir, "inpatient_consults")
    return extracts.period_stream(
        consults, "requested_at", _resolve_root(spark, root)
    ).catch_up()


def stream_record_usage_daily(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return clinical-record usage per day, site and kind, deduplicating redelivered entries."""
    usage = stream_table(spark, data_dir, "record_usage")
    return extracts.usage_stream(usage, _resolve_root(spark, root)).catch_up()
