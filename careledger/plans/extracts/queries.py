"""Queries that run the extract jobs against a data directory.

Each publishing job writes to a new scratch folder and returns the data read back from its files.
The default dates cover December 2025 to March 2026.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.plans.extracts import audits, catalogue, dashboards, jobs, publishing
from careledger.plans.extracts.production import production_report
from careledger.plans.extracts.windows import (
    SOURCE_DATE_COLUMNS,
    Days,
    resolve_windows,
    with_run_dates,
)
from careledger.sources import extracts
from careledger.sources.tables import read_table
from careledger.storage import new_scratch_folder

DEFAULT_RUN_DATES = Days(dt.date(2025, 12, 2), dt.date(2026, 4, 1))

_TRUNCATED_SOURCES = (
    "inpatient_consults",
    "discharges",
    "record_usage",
    "pharmacy_issues",
)
_RECORDED_SOURCES = (*_TRUNCATED_SOURCES, "production_lines")


def _read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def outpatient_nightly(
    spark: SparkSession, data_dir: str, nights: Days = DEFAULT_RUN_DATES
) -> DataFrame:
    """Publish and return the previous day's appointment summary for each run date."""
    inputs = _read_tables(spark, data_dir, ["bookings", "agenda", "services"]).values()
    target = new_scratch_folder(spark, "outpatient")
    return jobs.publish_outpatient(spark, *inputs, target, nights).read()


def inpatient_consults_nightly(
    spark: SparkSession, data_dir: str, nights: Days = DEFAULT_RUN_DATES
) -> DataFrame:
    """Publish the monthly inpatient consultation datasets and return their final contents."""
    source_df = read_table(spark, data_dir, "inpatient_consults")
    return jobs.publish_consults(
        spark, source_df, new_scratch_folder(spark, "consults"), nights
    ).read()


def discharges_nightly(
    spark: SparkSession, data_dir: str, nights: Days = DEFAULT_RUN_DATES
) -> DataFrame:
    """Publish the monthly discharge datasets and return their final contents."""
    source_df = read_table(spark, data_dir, "discharges")
    target = new_scratch_folder(spark, "discharges")
    return jobs.publish_discharges(spark, source_df, target, nights).read()


def readmissions_nightly(
    spark: SparkSession, data_dir: str, nights: Days = DEFAULT_RUN_DATES
) -> DataFrame:
    """Publish the one- and two-month readmission datasets and return their final contents."""
    source_df = read_table(spark, data_dir, "discharges")
    target = new_scratch_folder(spark, "readmissions")
    return jobs.publish_readmissions(spark, source_df, target, nights).read()


def production_nightly(
    spark: SparkSession, data_dir: str, nights: Days = DEFAULT_RUN_DATES
) -> DataFrame:
    """Publish and return the monthly billed service datasets, using an identity transform."""
    source_df = read_table(spark, data_dir, "production_lines")
    target = new_scratch_folder(spark, "production")
    return jobs.publish_production(
        spark, source_df, target, nights, transform=dict
    ).read()


def production_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production report of services, patients, diagnoses and amounts for all months."""
    return production_report(read_table(spark, data_dir, "production_lines"))


def record_usage_nightly(
    spark: SparkSession, data_dir: str, nights: Days = DEFAULT_RUN_DATES
) -> DataFrame:
    """Publish and return the previous day's two clinical form datasets for each run date."""
    source_df = read_table(spark, data_dir, "record_usage")
    return jobs.publish_record_usage(
        spark, source_df, new_scratch_folder(spark, "usage"), nights
    ).read()


def pharmacy_consumption_nightly(
    spark: SparkSession, data_dir: str, nights: Days = DEFAULT_RUN_DATES
) -> DataFrame:
    """Publish and return the monthly drug issue datasets as of each month's last extract."""
    source_df = read_table(spark, data_dir, "pharmacy_issues")
    return jobs.publish_consumption(
        spark, source_df, new_scratch_folder(spark, "pharmacy"), nights
    ).read()


def pharmacy_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a snapshot of the pharmacy inventory."""
    source_df = read_table(spark, data_dir, "pharmacy_stock")
    return jobs.publish_inventory(
        spark, source_df, new_scratch_folder(spark, "pharmacy")
    ).read()


def obligations_yearly(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Publish and return the contract obligations for one fiscal year."""
    source_df = read_table(spark, data_dir, "obligations")
    target = new_scratch_folder(spark, "obligations")
    return jobs.publish_obligations(spark, source_df, target, year).read()


def catalogue_night_run(
    spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2026, 3, 10)
) -> DataFrame:
    """Run all catalogue jobs for a run date and return their results. Raise if any job failed."""
    descriptors_df = read_table(spark, data_dir, "extract_jobs")
    target = new_scratch_folder(spark, "night")
    extractor = catalogue.from_tables(
        _read_tables(spark, data_dir, SOURCE_DATE_COLUMNS)
    )
    run_log_df = catalogue.run_catalogue(descriptors_df, extractor, target, run_date)
    return catalogue.raise_on_failed_jobs(run_log_df).select(
        "job_id", "dataset", "status", "row_count"
    )


def dashboard_file_delivery(
    spark: SparkSession,
    data_dir: str,
    nights: Days = Days(dt.date(2026, 3, 1), dt.date(2026, 3, 2)),
) -> DataFrame:
    """Deliver each job's dataset under a fixed file name and return per-file metrics.

    Long text in clinical sources is truncated, and billed services are aggregated into the
    production report.
    """
    source_col = F.col("source")
    descriptors_df = read_table(spark, data_dir, "extract_jobs").withColumns(
        {
            "cut_text": source_col.isin(*_TRUNCATED_SOURCES),
            "transform": F.when(source_col == "production_lines", "production_report"),
        }
    )
    extractor = catalogue.with_transforms(
        catalogue.from_tables(_read_tables(spark, data_dir, SOURCE_DATE_COLUMNS))
    )
    target = new_scratch_folder(spark, "dashboards")
    return dashboards.deliver_nightly_files(
        descriptors_df, extractor, target, nights.each()
    )


def window_extract(
    spark: SparkSession,
    data_dir: str,
    source: str = "production_lines",
    days: Days = Days(dt.date(2026, 2, 1), dt.date(2026, 3, 31)),
) -> DataFrame:
    """Extract a source's rows for one reporting window."""
    df = read_table(spark, data_dir, source)
    return extracts.extract_window(spark, df, SOURCE_DATE_COLUMNS[source], *days)


def csv_export(
    spark: SparkSession, data_dir: str, source: str = "inpatient_consults"
) -> DataFrame:
    """Write a table as CSV with a header row and read it back."""
    df = read_table(spark, data_dir, source)
    target = new_scratch_folder(spark, "csv-export")
    return (
        publishing.overwrite_dataset(df, source, target, "csv").read().drop("dataset")
    )


def backfill_plan(
    spark: SparkSession, data_dir: str, nights: Days = DEFAULT_RUN_DATES
) -> DataFrame:
    """Return the window and dataset name for each job and run date."""
    return _build_run_plan(spark, data_dir, nights).select(
        "job_id", "run_date", "window_start", "window_end", "window_upper", "dataset"
    )


def nightly_extract_volumes(
    spark: SparkSession, data_dir: str, nights: Days = DEFAULT_RUN_DATES
) -> DataFrame:
    """Measure each nightly extract's completeness by counting on-time and late-arriving rows."""
    sources = _read_tables(spark, data_dir, _RECORDED_SOURCES)
    return audits.compute_extract_volumes(
        _build_run_plan(spark, data_dir, nights), sources
    )


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows missed by the 1-day and 15-day lookbacks, by source and month."""
    return audits.count_missed_late_rows(
        _read_tables(spark, data_dir, _RECORDED_SOURCES)
    )


def truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each text column in the published extracts loses to truncation."""
    return audits.compute_truncation_losses(
        _read_tables(spark, data_dir, _TRUNCATED_SOURCES)
    )


def reporting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-day reporting calendar for each clinical form, based on ``recorded_at``."""
    entries_df = read_table(spark, data_dir, "record_usage").select(
        "entry_id", "recorded_at"
    )
    calendar_df = audits.with_reporting_calendar(
        entries_df, "recorded_at", start_day=-15, end_day=-1, add_day=1
    )
    return calendar_df.drop("recorded_at")


def _build_run_plan(spark: SparkSession, data_dir: str, nights: Days) -> DataFrame:
    return resolve_windows(
        with_run_dates(read_table(spark, data_dir, "extract_jobs"), nights)
    )
