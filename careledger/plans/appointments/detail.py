"""Row-level reports: appointment detail, open slots and the two audits.

Audits copy rows for manual review; they never remove them from the detail report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from careledger import layouts
from careledger.functions.dates import duration_minutes, parse_day_first, wait_days
from careledger.functions.expressions import quoted
from careledger.operators.bundles import unbundle, with_bundle
from careledger.operators.columns import (
    union_by_name,
    filter_incomplete_rows,
    text_columns,
)
from careledger.operators.joins import skew_left_join
from careledger.operators.sequences import preceding_count, look_back
from careledger.operators.skew import Sample, is_sampled, is_small
from careledger.plans.appointments.inputs import (
    AppointmentInputs,
    clean_columns,
    clean_report,
    parse_dates,
)
from careledger.plans.appointments.services import (
    MAPPING_COLUMNS,
    fill_mapping,
    map_services,
)
from careledger.plans.appointments.slots import (
    SLOT_INPUT_COLUMNS,
    duplicate_booking_label,
    label_rebookings,
    sample_bookings,
)
from careledger.plans.appointments.vocabulary import REFERRAL, SLOT_KEYS
from careledger.storage import ScratchSpace

AGENDA_ENRICHMENT_COLUMNS = (
    "assignment_type",
    "nationality",
    "neighbourhood_code",
    "neighbourhood_name",
    "locality_code",
    "locality_name",
)
OPEN_SLOT_COLUMNS = (
    "procedure_code",
    "specialty_code",
    "specialty_name",
    "admin_unit",
    "site",
    "doctor_id",
    "doctor_name",
    "duration",
    "service",
)
AUDIT_COLUMNS = (*layouts.BOOKINGS, *AGENDA_ENRICHMENT_COLUMNS, *MAPPING_COLUMNS)
DETAIL_COLUMNS = (*AUDIT_COLUMNS, "wait_days", "rebooking")
PAIR_COLUMNS = ("row_ord", "agenda_row_ord", "booking_id", *AGENDA_ENRICHMENT_COLUMNS)

# Open slots have a null `row_ord`, so with nulls last they sort after bookings on a tie.
DETAIL_ORDER = (*SLOT_KEYS, "booking_id", "row_ord", "agenda_row_ord")

_IS_OPEN = "booked_on IS NULL OR booked_on = ''"


@dataclass(frozen=True)
class AgendaExcerpt:
    """Raw agenda rows that include every open slot, plus a sample of the agenda's join keys."""

    rows: DataFrame
    sample: Sample | None = None


def excerpt_agenda(
    inputs: AppointmentInputs, scratch: ScratchSpace, also: Column | None = None
) -> AgendaExcerpt:
    """Materialise a large agenda's open slots and sample it in one scan. Use a small one as is.

    If ``also`` is given, rows matching it are included too and the excerpt retains all columns.
    """
    agenda = inputs.agenda
    scope = inputs.scope
    predicate = F.expr(_IS_OPEN)
    if is_small(agenda):
        return AgendaExcerpt(agenda)
    if also is None:
        agenda = agenda.select(
            *scope, "row_ord", "booking_id", "booked_on", *OPEN_SLOT_COLUMNS
        )
    else:
        predicate |= also
    flagged_df = agenda.withColumn(
        "_drawn", is_sampled(agenda) & F.expr("booking_id <> ''")
    )
    filtered_df = flagged_df.filter(F.col("_drawn") | predicate)
    metrics = Observation()
    staged_df = scratch.materialise(
        filtered_df.observe(metrics, F.count_if("_drawn").alias("drawn"))
    )
    sampled_df = staged_df.filter("_drawn").selectExpr(
        *scope, "booking_id", "row_ord AS agenda_row_ord"
    )
    return AgendaExcerpt(
        staged_df.drop("_drawn"), Sample.of_drawn(sampled_df, metrics.get["drawn"])
    )


def select_open_slots(agenda: DataFrame, *extra_cols: str) -> DataFrame:
    """Select unbooked agenda entries, omitting date, time and payer."""
    return clean_report(agenda.filter(_IS_OPEN), [*extra_cols, *OPEN_SLOT_COLUMNS])


def prepare_agenda_for_join(agenda: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the join keys and enrichment columns of agenda rows that have a booking ID."""
    columns = [
        *scope,
        "booking_id",
        "row_ord AS agenda_row_ord",
        *AGENDA_ENRICHMENT_COLUMNS,
    ]
    return clean_report(agenda.filter("booking_id <> ''"), columns)


def join_with_agenda(
    bookings: DataFrame,
    agenda_df: DataFrame,
    scope: Sequence[str] = (),
    **samples: Sample | None,
) -> DataFrame:
    """Left join bookings to the agenda on booking ID: one row per match, or nulls if unmatched."""
    join_keys = [*scope, "booking_id"]
    return skew_left_join(
        bookings,
        agenda_df,
        join_keys,
        row_id=["row_ord"],
        other_id=["agenda_row_ord"],
        **samples,
    )


def build_appointment_rows(
    inputs: AppointmentInputs,
    labelled: bool = True,
    excerpt: AgendaExcerpt | None = None,
) -> DataFrame:
    """Clean and enrich all bookings and open slots as the base for the row-level reports.

    ``appt_date`` is parsed, with the raw string kept in ``appt_date_text``. Missing service
    mappings are not filled yet. ``labelled=False`` omits ``rebooking``, which saves the audits a
    shuffle. If ``excerpt`` is given, the full agenda is read only for the join.
    """
    excerpt = excerpt or AgendaExcerpt(inputs.agenda)
    booked_df = (
        _join_with_labels(inputs, excerpt.sample)
        if labelled
        else _join_without_labels(inputs)
    )
    # Open slots have no booking ID or date, so they skip both shuffles.
    open_slots = select_open_slots(excerpt.rows, *inputs.scope, "row_ord")
    unbooked_df = map_services(open_slots, inputs.services).withColumnRenamed(
        "row_ord", "agenda_row_ord"
    )
    return union_by_name(booked_df, unbooked_df).withColumn(
        "duration", duration_minutes("duration")
    )


def _with_parsed_day(bookings: DataFrame) -> DataFrame:
    return bookings.withColumns(
        {
            "appt_date_text": F.col("appt_date"),
            "appt_date": parse_day_first("appt_date"),
        }
    )


def _join_without_labels(inputs: AppointmentInputs) -> DataFrame:
    # Join the lookup first so that audit filters are pushed below the agenda join's shuffle.
    bookings = map_services(
        _with_parsed_day(clean_report(inputs.bookings)), inputs.services
    )
    return join_with_agenda(
        bookings, prepare_agenda_for_join(inputs.agenda, inputs.scope), inputs.scope
    )


def _join_with_labels(
    inputs: AppointmentInputs, agenda_sample: Sample | None
) -> DataFrame:
    scope = inputs.scope
    # Clean columns in three steps: before the window, after it and after the joins. A single step
    # generates a method too large for the JVM to compile, so the stage would run interpreted.
    post_window_cols = {"affiliation", "service"}
    post_join_cols = {"booked_on", "birth_date", "duration"}
    pre_window_cols = set(layouts.BOOKINGS) - post_window_cols - post_join_cols
    bookings_sample = sample_bookings(inputs.bookings, scope)
    parsed_df = _with_parsed_day(clean_columns(inputs.bookings, pre_window_cols))
    # Pack string columns unused by the window and joins into one column for both shuffles.
    payload_cols = [
        name
        for name in text_columns(parsed_df)
        if name not in {*scope, *SLOT_INPUT_COLUMNS, *post_window_cols}
    ]
    bundled_df = with_bundle(parsed_df, list(map(quoted, payload_cols))).drop(
        *payload_cols
    )
    bookings = clean_columns(
        label_rebookings(bundled_df, scope, bookings_sample), post_window_cols
    )
    join_keys = [*scope, "booking_id"]
    agenda_df = prepare_agenda_for_join(inputs.agenda, scope)
    agenda_sample = agenda_sample or Sample.of(
        agenda_df.select(*join_keys, "agenda_row_ord")
    )
    agenda_df = look_back(
        agenda_df,
        join_keys,
        ["agenda_row_ord"],
        agenda_sample,
        _earlier=preceding_count(),
    )
    joined_df = join_with_agenda(
        bookings, agenda_df, scope, sample=bookings_sample, other_sample=agenda_sample
    )
    label = F.when(F.col("_earlier") > 0, duplicate_booking_label()).otherwise(
        F.col("rebooking")
    )
    labelled = joined_df.withColumn("rebooking", label).drop("_earlier")
    mapped_df = map_services(labelled, inputs.services)
    return clean_columns(unbundle(mapped_df, payload_cols), post_join_cols)


def detail_report(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the 48-column detail from :func:`build_appointment_rows`, with ``extra_cols`` first."""
    parsed_df = parse_dates(fill_mapping(df), "booked_on", "birth_date")
    detail_df = parsed_df.withColumn("wait_days", wait_days("booked_on", "appt_date"))
    return detail_df.selectExpr(*extra_cols, *DETAIL_COLUMNS)


def unmapped_report(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the audit of rows with a missing or partial service mapping, left unfilled."""
    return _select_audit_columns(
        filter_incomplete_rows(df, MAPPING_COLUMNS), extra_cols
    )


def has_visit_type_error() -> Column:
    """Return a predicate matching referrals and patient appointments with no visit type."""
    return F.expr(
        f"visit_type = '{REFERRAL}' OR (visit_type IS NULL AND patient_id IS NOT NULL)"
    )


def visit_type_report(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the audit of rows whose visit type must be corrected in the source system."""
    return _select_audit_columns(
        fill_mapping(df).filter(has_visit_type_error()), extra_cols
    )


def _select_audit_columns(df: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    raw_date_df = df.withColumn("appt_date", F.col("appt_date_text"))
    return raw_date_df.selectExpr(*extra_cols, *AUDIT_COLUMNS)
