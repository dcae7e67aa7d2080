"""Run nightly extracts from a table of job descriptors."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from careledger import storage
from careledger.operators.columns import union_by_name, truncate_long_text
from careledger.plans.extracts.production import production_report
from careledger.plans.extracts.publishing import FILE_FORMATS, with_dataset_name
from careledger.plans.extracts.windows import (
    SOURCE_DATE_COLUMNS,
    Days,
    resolve_windows,
    with_run_dates,
)
from careledger.session import create_literal_df, run_concurrently
from careledger.sources.extracts import (
    Procedures,
    Source,
    extract_snapshot,
    extract_window,
)

# Returns the rows for a resolved job descriptor, or None if the job's source is unknown.
Extractor = Callable[[SparkSession, Row], DataFrame | None]

# Default registry of transforms that descriptors can reference by name.
TRANSFORMS = {"production_report": production_report}

_log = logging.getLogger(__name__)
_RUN_LOG_SCHEMA = """run_date string, job_id bigint, dataset string, status string, row_count bigint,
             column_count int, message string"""


class FailedJobsError(RuntimeError):
    """One or more nightly jobs failed. The other jobs still ran, and all results were logged."""


class _JobResult(NamedTuple):
    status: str
    row_count: int | None = None
    column_count: int | None = None
    message: str | None = None


def from_tables(
    sources: Mapping[str, Source],
    date_columns: Mapping[str, str | None] = SOURCE_DATE_COLUMNS,
) -> Extractor:
    """Create an extractor that filters source tables.

    Windowed extracts are empty for sources without a date column.
    """

    def extract(spark: SparkSession, job: Row) -> DataFrame | None:
        if job.source not in sources:
            return None
        source = sources[job.source]
        date_column = date_columns.get(job.source)
        if job.grain == "snapshot":
            return extract_snapshot(spark, source)
        if date_column is None:
            return extract_snapshot(spark, source).filter("false")
        return extract_window(spark, source, date_column, *_get_job_window(job))

    return extract


def make_procedure_extractor(
    call_procedure: Procedures,
    procedure_names: Mapping[str, str],
    days_per_call: int | None = None,
) -> Extractor:
    """Create an extractor that returns the unfiltered result of a source's stored procedure.

    ``procedure_names`` maps sources to procedures. Snapshot jobs pass no arguments, fixed-year jobs
    pass the year, and all others pass the window's start and upper bound as ``yyyyMMdd``. Each
    call's result is read by a single task, so for procedures that only filter by date, set
    ``days_per_call`` to split the window across multiple calls.
    """

    def build_call_args(job: Row) -> list[tuple[str, ...]]:
        if job.grain == "snapshot":
            return [()]
        if job.fixed_year is not None:
            return [(str(job.fixed_year),)]
        window = _get_job_window(job)
        upper_offset = job.window_upper - window.last
        date_ranges = (days_per_call and window.split(days_per_call)) or [window]
        return [
            (f"{start:%Y%m%d}", f"{end + upper_offset:%Y%m%d}")
            for start, end in date_ranges
        ]

    def extract(spark: SparkSession, job: Row) -> DataFrame | None:
        if job.source not in procedure_names:
            return None
        result_dfs = [
            call_procedure(spark, procedure_names[job.source], *args)
            for args in build_call_args(job)
        ]
        return union_by_name(*result_dfs)

    return extract


def with_transforms(
    extractor: Extractor,
    transforms: Mapping[str, Callable[[DataFrame], DataFrame]] = TRANSFORMS,
) -> Extractor:
    """Wrap an extractor to apply the job's ``transform``, then truncate text if ``cut_text`` is set.

    Both descriptor columns are optional. Each step is skipped if its column is missing or null.
    """

    def extract(spark: SparkSession, job: Row) -> DataFrame | None:
        df = extractor(spark, job)
        job_config = job.asDict()
        if df is None:
            return None
        if transform_name := job_config.get("transform"):
            df = transforms[transform_name](df)
        return truncate_long_text(df) if job_config.get("cut_text") else df

    return extract


def _get_job_window(job: Row) -> Days:
    return Days(job.window_start, job.window_end)


def resolve_nightly_jobs(descriptors_df: DataFrame, run_date: dt.date) -> list[Row]:
    """Resolve each descriptor's dataset name and window for a run date.

    Open-ended windows are clamped to the years 1 to 9999, since no source has dates outside them.
    """
    min_date, max_date = (
        F.lit(day.isoformat()).cast("date") for day in (dt.date.min, dt.date.max)
    )
    clamped_bounds = {
        name: F.when(F.isnotnull(name), F.least(F.greatest(name, min_date), max_date))
        for name in ("window_start", "window_end", "window_upper")
    }
    return (
        resolve_windows(with_run_dates(descriptors_df, run_date))
        .withColumns(clamped_bounds)
        .collect()
    )


def run_catalogue(
    descriptors_df: DataFrame,
    extractor: Extractor,
    target: str,
    run_date: dt.date,
    resume: bool = True,
) -> DataFrame:
    """Run all jobs for a run date and return the run log, which is stored in ``target/run_record``.

    Each job publishes to ``target/job_<id>`` in its configured format, falling back to XLSX for
    unknown formats. Its status is ``published``, ``invalid``, ``unknown_source`` or ``failed``, and
    a failure does not stop other jobs. Each result is logged as its job finishes, so it survives an
    interrupted run. With ``resume``, jobs that already published for this run date are not rerun.
    """
    spark = descriptors_df.sparkSession
    run_date_str = run_date.isoformat()

    def publish(job: Row) -> _JobResult:
        if job.dataset is None:
            return _JobResult(
                "invalid", message="the name, the year or a day offset is unusable"
            )
        sink_cls = FILE_FORMATS.get(job.format, FILE_FORMATS["xlsx"])
        publication = sink_cls(spark, f"{target}/job_{job.job_id}")
        if not resume or publication.manifest().stamps.get(job.dataset) != run_date_str:
            df = extractor(spark, job)
            if df is None:
                return _JobResult(
                    "unknown_source", message=f"no source is called {job.source!r}"
                )
            publication.replace(
                with_dataset_name(df, job.dataset),
                [job.dataset],
                {job.dataset: run_date_str},
            )
        return _JobResult("published", *publication.size(job.dataset))

    def run_and_log(job: Row) -> tuple:
        try:
            result = publish(job)
        except Exception as error:
            _log.exception("extract job %s failed", job.job_id)
            result = _JobResult("failed", message=f"{type(error).__name__}: {error}")
        entry = run_date_str, job.job_id, job.dataset, *result
        get_attempt_path = partial(
            _attempt_location, target, run_date, f"job_{job.job_id}"
        )
        last_attempt = storage.find_last_sequence_number(spark, get_attempt_path)
        storage.create_text(
            spark, get_attempt_path(last_attempt + 1), json.dumps(entry)
        )
        return entry

    tasks = [
        partial(run_and_log, job)
        for job in resolve_nightly_jobs(descriptors_df, run_date)
    ]
    return create_literal_df(spark, run_concurrently(spark, tasks), _RUN_LOG_SCHEMA)


def read_run_log(spark: SparkSession, target: str, run_date: dt.date) -> DataFrame:
    """Read each finished job's latest result for a run date, even while other jobs are running."""
    entries = []
    for job in storage.list_names(spark, f"{target}/run_record/{run_date}"):
        get_attempt_path = partial(_attempt_location, target, run_date, job)
        if last_attempt := storage.find_last_sequence_number(spark, get_attempt_path):
            entries.append(
                json.loads(storage.read_text(spark, get_attempt_path(last_attempt)))
            )
    return create_literal_df(spark, entries, _RUN_LOG_SCHEMA)


def raise_on_failed_jobs(run_log_df: DataFrame) -> DataFrame:
    """Raise :class:`FailedJobsError` listing all failures, or return the run log if there are none."""
    if (
        failures := run_log_df.filter("status = 'failed'")
        .select("job_id", "message")
        .collect()
    ):
        raise FailedJobsError(
            "; ".join(f"job {job_id}: {message}" for job_id, message in failures)
        )
    return run_log_df


def _attempt_location(target: str, run_date: dt.date, job: str, number: int) -> str:
    return f"{target}/run_record/{run_date}/{job}/{number:05}.json"
