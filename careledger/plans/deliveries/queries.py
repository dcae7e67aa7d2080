"""Ingestion queries for landed files in a data directory. Side outputs go to new scratch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.functions.text import download_url
from careledger.plans.deliveries.files import (
    validate_files,
    scan_format,
    scan_preferred_format,
)
from careledger.plans.deliveries.folders import write_folder_reports
from careledger.sources.tables import read_table
from careledger.storage import new_scratch_folder


def _read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")


def csv_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all landed CSV booking reports."""
    return scan_format(
        _read_report_files(spark, data_dir),
        "bookings",
        "csv",
        new_scratch_folder(spark, "rejects"),
    )


def workbook_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all landed XLSX agenda reports."""
    return scan_format(
        _read_report_files(spark, data_dir),
        "agenda",
        "xlsx",
        new_scratch_folder(spark, "rejects"),
    )


def preferred_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each delivery's booking report from CSV, falling back to XLSX if there is no CSV."""
    return scan_preferred_format(
        _read_report_files(spark, data_dir),
        "bookings",
        new_scratch_folder(spark, "unusable"),
    )


def landed_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file against its expected layout and quarantine invalid files."""
    return validate_files(
        _read_report_files(spark, data_dir), new_scratch_folder(spark, "quarantine")
    )


def landed_folder_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the appointment job on every delivery and return the stored summaries."""
    services_df = read_table(spark, data_dir, "services")
    output_dir = new_scratch_folder(spark, "deliveries")
    tables = write_folder_reports(
        _read_report_files(spark, data_dir), services_df, output_dir
    )
    return tables["summary"].read()


def download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct download URL for each landed file."""
    return _read_report_files(spark, data_dir).select(
        "path", download_url("share_url").alias("download_url")
    )
