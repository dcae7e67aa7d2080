"""The hospital's recurring extract jobs. Call them from any scheduler with a run date.

Nightly jobs forward ``resume`` and ``runs_per_commit`` to
:func:`careledger.plans.extracts.windows.iter_pending_run_batches`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.columns import truncate_long_text
from careledger.plans.appointments.exports import build_sheets, report_workbooks
from careledger.plans.appointments.inputs import AppointmentInputs
from careledger.plans.extracts import publishing
from careledger.plans.extracts.production import production_step
from careledger.plans.extracts.selections import current_issues, readmitted_stays
from careledger.plans.extracts.windows import (
    Days,
    NightlyJob,
    Run,
    iter_pending_run_batches,
    publish_runs,
)
from careledger.session import run_concurrently
from careledger.sinks.csv_files import writing_in_place
from careledger.sinks.publication import Publication
from careledger.sinks.workbooks import WorkbookDatasets
from careledger.sources.extracts import Source, extract_snapshot
from careledger.storage import ScratchSpace

OUTPATIENT = NightlyJob("summary", "appt_date", dt.time(1, 0))
CONSULTS = NightlyJob("consults", "requested_at", dt.time(1, 10), monthly=True)
DISCHARGES = NightlyJob("discharges", "discharged_at", dt.time(1, 10), monthly=True)
READMISSIONS = NightlyJob(
    "readmissions", "admitted_at", dt.time(1, 10), start_day=-15, monthly=True
)
PRODUCTION = NightlyJob(
    "production", "served_at", dt.time(2, 0), monthly=True, grain="month"
)
RECORD_USAGE = NightlyJob("usage", "written_at", dt.time(2, 30))
CONSUMPTION = NightlyJob("consumption", "issued_at", dt.time(3, 0), monthly=True)

RECORD_KINDS = ("history", "register")

RunDates = Days | dt.date


def publish_consults(
    spark: SparkSession, source: Source, target: str, nights: RunDates, **options
) -> Publication:
    """Publish inpatient consultations requested in the month containing the previous day."""
    return publishing.extract_and_publish(
        spark, CONSULTS, source, target, nights, **options
    )


def publish_discharges(
    spark: SparkSession, source: Source, target: str, nights: RunDates, **options
) -> Publication:
    """Publish stays discharged in the month containing the previous day."""
    return publishing.extract_and_publish(
        spark, DISCHARGES, source, target, nights, **options
    )


def publish_readmissions(
    spark: SparkSession, source: Source, target: str, nights: RunDates, **options
) -> Publication:
    """Publish readmissions with a 15-day lookback that covers the prior month through the 15th."""
    return publishing.extract_and_publish(
        spark, READMISSIONS, source, target, nights, select=readmitted_stays, **options
    )


def publish_record_usage(
    spark: SparkSession, source: Source, target: str, nights: RunDates, **options
) -> Publication:
    """Publish the previous day's clinical forms as separate history and register datasets."""
    publication = WorkbookDatasets(spark, target, fixed_names=True)
    # A day's two datasets are written in one pass and committed together, so checking one of them
    # is enough to find pending runs.
    tracked_kind = RECORD_KINDS[0]
    kind_col = F.col("record_kind")
    job = replace(RECORD_USAGE, name=f"{RECORD_USAGE.name}_{tracked_kind}")
    for runs in iter_pending_run_batches(publication, job, nights, **options):
        df = publishing.extract_runs(spark, job, source, runs).filter(
            kind_col.isin(*RECORD_KINDS)
        )
        by_kind_df = df.withColumn(
            "dataset", F.replace("dataset", F.lit(tracked_kind), kind_col)
        )
        per_kind_runs = [
            run._replace(dataset=run.dataset.replace(tracked_kind, kind))
            for run in runs
            for kind in RECORD_KINDS
        ]
        publish_runs(publication, truncate_long_text(by_kind_df), per_kind_runs)
    return publication


def publish_production(
    spark: SparkSession,
    source: Source,
    target: str,
    nights: RunDates,
    transform: publishing.Transform = production_step,
    result: str = "production",
    **options,
) -> Publication:
    """Transform and publish billed services for the month containing the previous day.

    The extract is passed to ``transform`` under the key ``production``.
    """
    return publishing.extract_transform_publish(
        spark,
        PRODUCTION,
        {"production": source},
        transform,
        result,
        target,
        nights,
        **options,
    )


def publish_consumption(
    spark: SparkSession, source: Source, target: str, nights: RunDates, **options
) -> Publication:
    """Publish the latest revision of each drug issue in the month containing the previous day."""
    return publishing.extract_and_publish(
        spark, CONSUMPTION, source, target, nights, select=current_issues, **options
    )


def publish_inventory(spark: SparkSession, source: Source, target: str) -> Publication:
    """Publish the full pharmacy inventory, overwriting the previous snapshot."""
    return publishing.publish_snapshot(spark, "inventory", source, target)


def publish_pharmacy(
    spark: SparkSession,
    issues: Source,
    stock: Source,
    target: str,
    nights: RunDates,
    **options,
) -> Publication:
    """Publish consumption and, only if that succeeds, the inventory it is compared against."""
    publish_consumption(spark, issues, target, nights, **options)
    return publish_inventory(spark, stock, target)


def publish_obligations(
    spark: SparkSession, source: Source, target: str, year: int
) -> Publication:
    """Publish contract obligations for one fiscal year."""
    return publishing.publish_year(
        spark, "obligations", source, "fiscal_year", year, target
    )


def publish_outpatient(
    spark: SparkSession,
    bookings: Source,
    agenda: Source,
    services: Source,
    target: str,
    nights: RunDates,
    **options,
) -> Publication:
    """Publish the previous day's appointment summary, using only that day's bookings and agenda.

    Sources must match the declared layouts. A source without ``row_ord``, such as a database table,
    is assigned one in read order. Both extracts are staged as CSV under ``target/staging``. The
    detail report and the three audits are written to ``target/work``, and only the summary is
    published.
    """
    publication = report_workbooks(spark, target, "summary", fixed_names=True)
    sources = {"bookings": bookings, "agenda": agenda}
    services_df = extract_snapshot(spark, services)
    for runs in iter_pending_run_batches(publication, OUTPATIENT, nights, **options):
        with ScratchSpace(spark, "outpatient") as scratch:
            publish_runs(
                publication,
                _build_daily_summary(sources, services_df, target, runs, scratch),
                runs,
            )
    return publication


def _build_daily_summary(
    sources: dict[str, Source],
    services: DataFrame,
    target: str,
    runs: list[Run],
    scratch: ScratchSpace,
) -> DataFrame:
    spark = services.sparkSession

    def ensure_row_ordinal(df: DataFrame) -> DataFrame:
        if "row_ord" in df.columns:
            return df
        return scratch.materialise(
            df.withColumn("row_ord", F.monotonically_increasing_id())
        )

    def write_side_output(name: str) -> None:
        publish_runs(
            report_workbooks(spark, f"{target}/work/{name}", name), sheets[name], runs
        )

    staging_factory = publishing.make_staging_factory(spark, target, "csv")
    with writing_in_place(spark):
        extracts = publishing.stage_sources(
            spark, OUTPATIENT, sources, runs, staging_factory, scratch
        )
    inputs = map(
        ensure_row_ordinal, [extracts["bookings"], extracts["agenda"], services]
    )
    sheets = build_sheets(AppointmentInputs(*inputs, scope=("dataset",)), scratch)
    run_concurrently(
        spark,
        [partial(write_side_output, name) for name in sheets if name != "summary"],
    )
    return sheets["summary"]
