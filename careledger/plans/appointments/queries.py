"""Appointment report queries over a data directory. Jobs that write use a new scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.functions.dates import duration_minutes
from careledger.plans.appointments import (
    detail,
    exports,
    quality,
    services,
    slots,
    summary,
)
from careledger.plans.appointments.inputs import (
    AppointmentInputs,
    get_top_payer,
    clean_report,
    parse_dates,
    with_wait_days,
)
from careledger.plans.appointments.tallies import tally_bookings
from careledger.plans.appointments.vocabulary import GROUP_KEYS
from careledger.sources.tables import read_table, table_location
from careledger.storage import new_scratch_folder

_inputs = AppointmentInputs.from_tables


def appointment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full appointment job and return metadata for its five output workbooks."""
    locations = [
        table_location(data_dir, name) for name in ("bookings", "agenda", "services")
    ]
    return exports.run_appointment_job(
        spark, *locations, new_scratch_folder(spark, "reports")
    )


def appointment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, enriched bookings and open slots with wait days and rebooking labels."""
    return detail.detail_report(detail.build_appointment_rows(_inputs(spark, data_dir)))


def appointment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate appointments and wait days by payer, day, service class, site and service line."""
    return summary.summarise(tally_bookings(_inputs(spark, data_dir)))


def open_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unbooked agenda slots."""
    return detail.select_open_slots(read_table(spark, data_dir, "agenda"))


def unmapped_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings and open slots whose service mapping is missing or incomplete."""
    return detail.unmapped_report(
        detail.build_appointment_rows(_inputs(spark, data_dir), labelled=False)
    )


def visit_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointments recorded as referrals, or with a patient but no visit type."""
    appointments_df = detail.build_appointment_rows(
        _inputs(spark, data_dir), labelled=False
    )
    return detail.visit_type_report(appointments_df)


def agenda_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bookings with assignment type, nationality and address from matching agenda rows."""
    bookings = clean_report(
        read_table(spark, data_dir, "bookings"), ["row_ord", "booking_id"]
    )
    agenda = detail.prepare_agenda_for_join(read_table(spark, data_dir, "agenda"))
    return detail.join_with_agenda(bookings, agenda).select(*detail.PAIR_COLUMNS)


def service_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup with one row per normalised key, reporting duplicates and conflicts."""
    return services.load_lookup(spark, table_location(data_dir, "services"))


def service_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map bookings to specialty group, line and class; group and line default to the service."""
    bookings = clean_report(
        read_table(spark, data_dir, "bookings"), ["row_ord", "service"]
    )
    mapped_df = services.map_services(bookings, read_table(spark, data_dir, "services"))
    return services.fill_mapping(mapped_df)


def booking_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's parsed dates, duration in minutes and wait days."""
    bookings = read_table(spark, data_dir, "bookings").select(
        "row_ord", "booked_on", "appt_date", "birth_date", "preferred_date", "duration"
    )
    waits_df = with_wait_days(parse_dates(bookings, "birth_date", "preferred_date"))
    return waits_df.withColumn("duration", duration_minutes("duration"))


def slot_rebookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each booking based on the status of the previous booking in its slot."""
    return slots.slot_labels(
        slots.select_slot_columns(read_table(spark, data_dir, "bookings"))
    )


def category_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw category values in the reports and flag those the summary recognises."""
    return quality.category_spellings(_inputs(spark, data_dir).reports)


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and durations in both input reports that would fail strict parsing."""
    reports = _inputs(spark, data_dir).reports
    return quality.validate_reports(reports, new_scratch_folder(spark, "invalid-rows"))


def booking_agenda_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking ids with discrepancies between the bookings and agenda reports."""
    return quality.reconcile_ids(**_inputs(spark, data_dir).reports)


def unmapped_service_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List services to add or complete in the lookup, with the closest known service name."""
    return quality.lookup_worklist(_inputs(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments per summary group by recognised status."""
    return summary.count_statuses(
        tally_bookings(_inputs(spark, data_dir), labelled=False)
    )


def status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a crosstab of groups by observed status in wide format and return it in long format."""
    crosstab = summary.build_status_crosstab(
        tally_bookings(_inputs(spark, data_dir), labelled=False)
    )
    location = new_scratch_folder(spark, "status-crosstab")
    for index, wide_df in enumerate(crosstab.wide_tables(), 1):
        wide_df.write.parquet(f"{location}/{index}")
    return crosstab.long("appointments")


def rebooking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments per summary group by rebooking label."""
    return summary.count_rebooking_labels(tally_bookings(_inputs(spark, data_dir)))


def attended_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attended appointments per group by visit type, affiliation and assignment type."""
    return summary.compute_attended_breakdown(
        tally_bookings(_inputs(spark, data_dir), labelled=False)
    )


def mean_wait_by_visit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute booking counts and total and mean wait days per summary group by visit type."""
    return summary.compute_waits_by_visit_type(
        tally_bookings(_inputs(spark, data_dir), labelled=False)
    )


def summary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported hours and both consistency checks for each summary group."""
    return summary_extended(spark, data_dir).select(
        *GROUP_KEYS, "assigned", "reported_hours", "visit_check", "affiliation_check"
    )


def summary_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary with the optional reported hours, mean waits and consistency checks."""
    return summary.summarise(tally_bookings(_inputs(spark, data_dir)), extras=True)


def summary_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary with null measures filled with 0 so that dashboards can sum them."""
    return summary.summarise(
        tally_bookings(_inputs(spark, data_dir)), fill_missing=True
    )


def payer_scoped_summary(
    spark: SparkSession, data_dir: str, payer: str | None = None
) -> DataFrame:
    """Summarise inputs filtered to one payer, by default the one with the most bookings."""
    inputs = _inputs(spark, data_dir)
    return summary.summarise(
        tally_bookings(inputs.for_payer(payer or get_top_payer(inputs.bookings)))
    )


def summary_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary by month, site and service line, with subtotals and a grand total."""
    return summary.roll_up_months(summary_zero_filled(spark, data_dir))


def detail_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail report as monthly workbooks sorted by slot, and read them back."""
    workbooks = exports.export_detail(
        _inputs(spark, data_dir), new_scratch_folder(spark, "detail")
    )
    detail_df = workbooks.read(position="position")
    return detail_df.selectExpr(
        "dataset AS workbook", "position", *detail.DETAIL_COLUMNS
    )


def summary_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary as one sorted workbook with its published headers, and read it back."""
    summary_df = appointment_summary(spark, data_dir)
    workbook = exports.export_summary(summary_df, new_scratch_folder(spark, "summary"))
    return workbook.read(position="position").selectExpr(
        "position", *summary_df.columns
    )
