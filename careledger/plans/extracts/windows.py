"""Resolve job descriptors and run dates to extract windows, dataset names and source rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions import calendar
from careledger.functions.dates import timestamp_ntz_literal
from careledger.functions.expressions import all_not_null
from careledger.session import create_literal_df
from careledger.sinks.publication import Publication
from careledger.sources.extracts import event_day, is_in_date_range

# A backfill commits half a year of daily datasets at a time, limiting the work lost if interrupted.
RUNS_PER_COMMIT = 186

# The event date column of each known source. Stock is a current-state snapshot, so it has none.
SOURCE_DATE_COLUMNS = {
    "bookings": "appt_date",
    "agenda": "appt_date",
    "inpatient_consults": "requested_at",
    "discharges": "discharged_at",
    "production_lines": "served_at",
    "record_usage": "written_at",
    "pharmacy_issues": "issued_at",
    "pharmacy_stock": None,
    "obligations": "fiscal_year",
}


class Days(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: dt.date
    last: dt.date

    @classmethod
    def of(cls, dates: Days | dt.date) -> Days:
        return cls(dates, dates) if isinstance(dates, dt.date) else cls(*dates)

    def label(self, name: str) -> str:
        """Return the dataset name, formatted as ``name_START_END``."""
        return f"{name}_{self.first:%Y%m%d}_{self.last:%Y%m%d}"

    def split(self, size: int) -> list[Days]:
        """Split into consecutive ranges of ``size`` days. The last range may be shorter."""
        span = dt.timedelta(size - 1)
        return [Days(day, min(day + span, self.last)) for day in self.each()[::size]]

    def each(self) -> list[dt.date]:
        return [
            self.first + dt.timedelta(n)
            for n in range((self.last - self.first).days + 1)
        ]


@dataclass(frozen=True)
class NightlyJob:
    """A job scheduled at a local time, with a window defined by day offsets from its run date.

    ``monthly`` expands the window to whole months, so each run overwrites the month and picks up
    late-arriving rows. ``grain`` (``range``, ``month`` or ``year``) sets the dataset name format.
    """

    name: str
    date_column: str
    starts_at: dt.time
    start_day: int = -1
    end_day: int = -1
    monthly: bool = False
    grain: str = "range"


class Run(NamedTuple):
    """A single job run: its target dataset, date range and UTC start time."""

    dataset: str
    days: Days
    instant: dt.datetime


# Selects the source rows for a set of runs, given the source's date column; see `rows_of_runs`.
RowSelector = Callable[[DataFrame, str, Sequence[Run]], DataFrame]


def with_run_dates(descriptors: DataFrame, run_dates: Days | dt.date) -> DataFrame:
    """Explode each job descriptor into one row per ``run_date``."""
    first, last = Days.of(run_dates)
    return descriptors.withColumn(
        "run_date", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )


def resolve_windows(jobs: DataFrame) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``window_upper`` and ``dataset`` per job and run date.

    A snapshot has no window. A fixed year overrides the offsets. Otherwise all three offsets are
    required, and the window and dataset are null if any is missing.
    """
    offsets = ["start_day", "end_day", "add_day"]
    day_window = calendar.day_window(F.col("run_date"), *map(F.col, offsets))
    grain, year = F.col("grain"), F.col("fixed_year")
    is_snapshot = grain == "snapshot"
    has_year = year.isNotNull()
    candidate_bounds = zip(
        calendar.year_window(year), calendar.month_window(day_window), day_window
    )
    bounds = {
        f"window_{name}": F.when(is_snapshot, None)
        .when(has_year, year_bound)
        .when(~all_not_null(offsets), None)
        .when(F.col("monthly"), month_bound)
        .otherwise(day_bound)
        for name, (year_bound, month_bound, day_bound) in zip(
            day_window._fields, candidate_bounds
        )
    }
    name_grain = F.when(is_snapshot, grain).when(has_year, "year").otherwise(grain)
    dataset = calendar.period_name(
        F.col("name"), calendar.DateWindow(*map(F.col, bounds)), name_grain
    )
    return jobs.withColumns(bounds).withColumn("dataset", dataset)


def get_run_start_utc(run_date: dt.date, starts_at: dt.time) -> dt.datetime:
    """Convert a local start time to a naive UTC datetime, comparable with ``recorded_at``."""
    local_start = dt.datetime.combine(
        run_date, starts_at, ZoneInfo(calendar.REPORTING_ZONE)
    )
    return local_start.astimezone(dt.timezone.utc).replace(tzinfo=None)


def plan_runs(
    spark: SparkSession, job: NightlyJob, run_dates: Days | dt.date
) -> list[Run]:
    """Return the latest run for each dataset within ``run_dates``, as it overwrites earlier ones."""
    descriptor = (job.name, job.start_day, job.end_day, 1, job.monthly, None, job.grain)
    schedule = create_literal_df(
        spark,
        [(run_date, *descriptor) for run_date in Days.of(run_dates).each()],
        """run_date date, name string, start_day int, end_day int, add_day int, monthly boolean,
           fixed_year int, grain string""",
    )
    windows = resolve_windows(schedule).select(
        "run_date", "dataset", "window_start", "window_end"
    )
    latest_runs = {
        dataset: Run(
            dataset, Days(start, end), get_run_start_utc(run_date, job.starts_at)
        )
        for run_date, dataset, start, end in sorted(windows.collect())
    }
    return list(latest_runs.values())


def iter_pending_run_batches(
    publication: Publication,
    job: NightlyJob,
    run_dates: Days | dt.date,
    resume: bool = False,
    runs_per_commit: int = RUNS_PER_COMMIT,
) -> Iterator[list[Run]]:
    """Yield pending runs in batches, each to be computed in one pass and committed together.

    With ``resume``, skip datasets already published by the same run or a later one.
    """
    runs = plan_runs(publication.spark, job, run_dates)
    if resume:
        published_stamps = publication.manifest().stamps
        runs = [
            run
            for run in runs
            if published_stamps.get(run.dataset, "") < run.instant.isoformat()
        ]
    for start in range(0, len(runs), runs_per_commit):
        yield runs[start : start + runs_per_commit]


def publish_runs(
    publication: Publication, rows: DataFrame, runs: Sequence[Run]
) -> None:
    """Overwrite each run's dataset and record the run's start time in the manifest."""
    stamps = {run.dataset: run.instant.isoformat() for run in runs}
    publication.replace(rows, list(stamps), stamps)


def get_covering_range(runs: Sequence[Run]) -> Days:
    """Return the smallest date range that covers every run's window."""
    return Days(min(run.days.first for run in runs), max(run.days.last for run in runs))


def rows_of_runs(rows: DataFrame, date_column: str, runs: Sequence[Run]) -> DataFrame:
    """Select the rows for all runs in a single source scan, prepending a ``dataset`` column.

    If the source has ``recorded_at``, each run includes only rows recorded by its start time. The
    broadcast side has one row per run and day, so its size is independent of the data volume.
    """
    in_range = rows.filter(
        is_in_date_range(rows, date_column, *get_covering_range(runs))
    )
    if "recorded_at" in rows.columns:
        in_range = in_range.filter(
            F.col("recorded_at") <= timestamp_ntz_literal(max(r.instant for r in runs))
        )
    if len(runs) == 1:
        (run,) = runs
        tagged = in_range.withColumns(
            {"dataset": F.lit(run.dataset), "_run": timestamp_ntz_literal(run.instant)}
        )
    else:
        run_days = [
            (run.dataset, day, run.instant) for run in runs for day in run.days.each()
        ]
        run_lookup = create_literal_df(
            rows.sparkSession, run_days, "dataset string, _day date, _run timestamp_ntz"
        )
        tagged = in_range.join(
            F.broadcast(run_lookup), event_day(rows, date_column) == F.col("_day")
        )
    visible = (
        tagged.filter("recorded_at <= _run")
        if "recorded_at" in rows.columns
        else tagged
    )
    return visible.select("dataset", rows["*"])
