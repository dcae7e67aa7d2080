"""Streaming ingestion of booking report files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from careledger.layouts import BOOKINGS
from careledger.operators.joins import prune_to_batch_keys
from careledger.plans.deliveries.files import with_file_metadata, get_invalid_files
from careledger.sinks.publication import Batch
from careledger.sinks.tables import StoredTable
from careledger.sinks.versions import VersionedTable
from careledger.sources.landed import bind_records, get_file_verdicts, parse_files
from careledger.storage import ScratchSpace
from careledger.streaming.runner import StreamJob


def landed_report_stream(files: DataFrame, root: str) -> StreamJob:
    """Ingest each folder's booking records, preferring its CSV over its workbook.

    A CSV supersedes the workbook even if it is invalid or empty, so processed files are tracked in
    ``root/arrivals``. Invalid files are copied to ``root/quarantine`` without failing the stream.
    """
    spark = files.sparkSession
    records = VersionedTable(spark, f"{root}/result", "folder")
    arrivals = StoredTable(spark, f"{root}/arrivals", key="format")
    quarantine = StoredTable(spark, f"{root}/quarantine", key="verdict")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if records.log.manifest().holds(batch):
            return
        with ScratchSpace(spark, "landed-reports") as scratch:
            parsed = scratch.materialise(parse_files(batch_df))
            verdicts = get_file_verdicts(parsed)
            arrivals.append(verdicts, batch)
            quarantine.append(get_invalid_files(batch_df, verdicts), batch)

            csv_arrivals = prune_to_batch_keys(
                arrivals.read(["csv"]), verdicts, "folder"
            )
            superseded = csv_arrivals.selectExpr("folder", "'xlsx' AS format")
            current = parsed.join(superseded, ["folder", "format"], "left_anti")
            bookings = bind_records(current, ["folder", "format", "row_no"], BOOKINGS)
            records.replace(bookings, get_file_verdicts(current), batch)
        for table in (records, arrivals, quarantine):
            table.compact()

    reports = with_file_metadata(files).filter("report = 'bookings'")
    return StreamJob(reports, root, process_batch, records.read)
