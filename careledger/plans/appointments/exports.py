"""The end-to-end appointment job and the Excel exports of its reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from careledger.functions.calendar import month_key, key_or_undated
from careledger.functions.dates import format_day_first
from careledger.layouts import DETAIL_HEADERS, SUMMARY_HEADERS
from careledger.plans.appointments import detail
from careledger.plans.appointments.inputs import AppointmentInputs
from careledger.plans.appointments.quality import (
    find_invalid_rows,
    has_invalid_value,
    require_valid,
    validate_reports,
)
from careledger.plans.appointments.summary import summarise
from careledger.plans.appointments.tallies import tally_detail
from careledger.plans.appointments.vocabulary import GROUP_KEYS
from careledger.session import create_literal_df, run_concurrently
from careledger.sinks.publication import Segment
from careledger.sinks.workbooks import WorkbookDatasets
from careledger.storage import ScratchSpace

_ROW_ORDER_COLUMNS = ("row_ord", "agenda_row_ord")
_DETAIL_LAYOUT = {
    "headers": DETAIL_HEADERS,
    "order": [
        "appt_day" if name == "appt_date" else name for name in detail.DETAIL_ORDER
    ],
    "hidden": ("appt_day", *_ROW_ORDER_COLUMNS),
}
_SHEET_LAYOUTS = {
    "detail": _DETAIL_LAYOUT,
    "open_slots": {"headers": DETAIL_HEADERS},
    "unmapped": {"headers": DETAIL_HEADERS},
    "visit_type_errors": {"headers": DETAIL_HEADERS},
    "summary": {"headers": SUMMARY_HEADERS, "order": GROUP_KEYS},
}
REPORT_NAMES = tuple(_SHEET_LAYOUTS)


def build_reports(
    inputs: AppointmentInputs,
    scratch: ScratchSpace,
    excerpt: detail.AgendaExcerpt | None = None,
    counted: Observation | None = None,
) -> dict[str, DataFrame]:
    """Return the five reports keyed by name, each with the inputs' scope columns first.

    The joins and slot labels are materialised once in scratch space, and each report reads only
    the columns it needs. The detail report also retains the row ordinals from both inputs.
    In the same pass, ``counted`` collects the row count of every report except the summary.
    """
    scope = inputs.scope
    excerpt = excerpt or detail.AgendaExcerpt(inputs.agenda)
    joined_df = detail.build_appointment_rows(inputs, excerpt=excerpt)
    staged_df = scratch.materialise(
        joined_df.observe(counted, *_row_counts()) if counted else joined_df
    )
    detail_df = detail.detail_report(staged_df, *scope, *_ROW_ORDER_COLUMNS)
    return {
        "detail": detail_df,
        "open_slots": detail.select_open_slots(excerpt.rows, *scope),
        "unmapped": detail.unmapped_report(staged_df, *scope),
        "visit_type_errors": detail.visit_type_report(staged_df, *scope),
        "summary": summarise(tally_detail(detail_df), scope),
    }


def _row_counts() -> list[Column]:
    return [
        F.count("*").alias("detail"),
        F.count_if(F.isnull("row_ord")).alias("open_slots"),
        F.count_if("incomplete").alias("unmapped"),
        F.count_if(detail.has_visit_type_error()).alias("visit_type_errors"),
    ]


def build_sheets(
    inputs: AppointmentInputs, scratch: ScratchSpace, **options
) -> dict[str, DataFrame]:
    """Return the reports from :func:`build_reports`, formatted for :func:`report_workbooks`."""
    reports = build_reports(inputs, scratch, **options)
    return reports | {"detail": _with_day_first_dates(reports["detail"])}


def report_workbooks(
    spark: SparkSession, root: str, report_name: str, **options
) -> WorkbookDatasets:
    """Create a workbook sink with the headers and sort order of the given report."""
    return WorkbookDatasets(spark, root, **_SHEET_LAYOUTS[report_name], **options)


def run_appointment_job(
    spark: SparkSession,
    bookings: str,
    agenda: str,
    services: str,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Read the three inputs and publish the five reports as ``output_dir/reports/NAME.xlsx``.

    All five replace the previous run's reports in one commit. Invalid dates and durations are
    treated as null and their rows are copied to ``output_dir/invalid_rows``. With ``strict``, they
    fail the job before anything is written. Returns each report's row and column count.
    """
    inputs = AppointmentInputs.from_locations(spark, bookings, agenda, services)
    if strict:
        require_valid(find_invalid_rows(inputs.reports))
    sink = WorkbookDatasets(spark, f"{output_dir}/reports", fixed_names=True)
    base_manifest = sink.manifest()
    with ScratchSpace(spark, "appointments") as scratch:
        excerpt = detail.excerpt_agenda(inputs, scratch, also=has_invalid_value())
        counted = Observation()
        sheets = build_sheets(inputs, scratch, excerpt=excerpt, counted=counted)
        row_counts = {name: {name: count} for name, count in counted.get.items()}

        def write_report(name: str) -> list[Segment]:
            report_df = sheets[name].withColumn("dataset", F.lit(name))
            workbooks = report_workbooks(spark, sink.root, name, fixed_names=True)
            return workbooks.write(report_df, [name], row_counts.get(name))

        reports_to_validate = inputs.reports | {"agenda": excerpt.rows}
        validate = partial(
            validate_reports, reports_to_validate, f"{output_dir}/invalid_rows"
        )
        *write_results, _ = run_concurrently(
            spark, [*[partial(write_report, name) for name in sheets], validate]
        )
    segments = [
        segment for report_segments in write_results for segment in report_segments
    ]
    sink.commit(
        base_manifest, sheets["summary"].schema, segments, replacing=REPORT_NAMES
    )
    sizes = [(name, *sink.size(name)) for name in REPORT_NAMES]
    return create_literal_df(
        spark, sizes, "report string, row_count bigint, column_count int"
    )


def export_detail(inputs: AppointmentInputs, root: str) -> WorkbookDatasets:
    """Overwrite the export at ``root`` with one detail workbook per month, sorted by slot."""
    dataset_name = F.concat(F.lit("detail_"), key_or_undated(month_key("appt_date")))
    with ScratchSpace(inputs.agenda.sparkSession, "detail") as scratch:
        df = detail.build_appointment_rows(
            inputs, excerpt=detail.excerpt_agenda(inputs, scratch)
        )
        detail_df = detail.detail_report(df, *_ROW_ORDER_COLUMNS).withColumn(
            "dataset", dataset_name
        )
        return _export(_with_day_first_dates(detail_df), root, "detail")


def export_summary(summary: DataFrame, root: str) -> WorkbookDatasets:
    """Overwrite the export at ``root`` with the summary, sorted by key, using published headers."""
    return _export(
        summary.withColumn("dataset", F.lit("summary")), root, "summary", ["summary"]
    )


def _export(
    df: DataFrame, root: str, report_name: str, dataset_names: Sequence[str] = ()
) -> WorkbookDatasets:
    spark = df.sparkSession
    workbooks = report_workbooks(
        spark, root, report_name, keep_empty_text=False, fixed_names=True
    )
    workbooks.overwrite(df, dataset_names)
    return workbooks


def _with_day_first_dates(detail_df: DataFrame) -> DataFrame:
    formatted = {
        name: format_day_first(name)
        for name in ("booked_on", "appt_date", "birth_date")
    }
    return detail_df.withColumns({"appt_day": F.col("appt_date"), **formatted})
