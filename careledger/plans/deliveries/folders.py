"""Run the appointment job for all delivery folders in a single pass."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from careledger.layouts import REPORTS
from careledger.plans.appointments.exports import build_reports
from careledger.plans.appointments.inputs import AppointmentInputs
from careledger.plans.deliveries.files import (
    with_file_metadata,
    parse_preferred_format,
    find_unusable_reports,
)
from careledger.session import run_concurrently
from careledger.sinks.versions import VersionedTable
from careledger.sources.landed import bind_records
from careledger.storage import ScratchSpace


def write_folder_reports(
    files: DataFrame, services: DataFrame, output_dir: str
) -> dict[str, VersionedTable]:
    """Write the five reports, and the list of ``skipped`` folders, as tables keyed by folder.

    A folder is skipped if either input report is missing or invalid. Existing rows for the folders
    in ``files`` are overwritten, even if the new result is empty. Other folders are unchanged.
    """
    spark = files.sparkSession
    annotated_files = with_file_metadata(files)
    with ScratchSpace(spark, "folder-reports") as scratch:
        parsed_df = scratch.materialise(parse_preferred_format(annotated_files))
        skipped_df = scratch.materialise(
            find_unusable_reports(annotated_files, parsed_df, REPORTS)
        )
        valid_df = parsed_df.join(skipped_df.select("folder"), "folder", "left_anti")
        bookings, agenda = run_concurrently(
            spark,
            [
                partial(scratch.materialise, _get_report_records(valid_df, name))
                for name in REPORTS
            ],
        )
        inputs = AppointmentInputs(bookings, agenda, services, scope=("folder",))
        results = build_reports(inputs, scratch) | {"skipped": skipped_df}
        tables = {
            name: VersionedTable(spark, f"{output_dir}/{name}", "folder")
            for name in results
        }

        def write_table(name: str) -> None:
            tables[name].replace(results[name], annotated_files)
            tables[name].compact()

        run_concurrently(spark, [partial(write_table, name) for name in tables])
    return tables


def _get_report_records(parsed_df: DataFrame, report: str) -> DataFrame:
    report_df = parsed_df.filter(parsed_df.report == report)
    return bind_records(report_df, ["folder", "row_no AS row_ord"], REPORTS[report])
