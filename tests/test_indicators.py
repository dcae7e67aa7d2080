"""Test indicators and audits on synthetic boundary cases with hand-calculated expected values."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from careledger.plans.appointments import quality
from careledger.plans.appointments.inputs import AppointmentInputs
from careledger.plans.appointments.tallies import tally_bookings
from careledger.plans.extracts import audits
from careledger.plans.indicators import (
    census,
    contracts,
    inpatient,
    patients,
    pharmacy,
    slots,
    waits,
)
from careledger.session import create_literal_df
from tests.support import to_multiset, table

DATE_RANGE = dt.date(2025, 12, 1), dt.date(2026, 3, 31)


def make_table_df(spark, name, columns, *rows, **defaults):
    return table(
        spark, name, [defaults | dict(zip(columns.split(), row)) for row in rows]
    )


def bookings(spark, columns, *rows, **defaults):
    return make_table_df(
        spark, "bookings", columns, *rows, site="S", specialty_name="M", **defaults
    )


def day(day_of_month, month=2):
    return dt.date(2026, month, day_of_month)


def make_timestamp(day_of_month, hour=0, offset_micros=0, month=2):
    return dt.datetime(2026, month, day_of_month, hour) + dt.timedelta(
        microseconds=offset_micros
    )


def test_monthly_wait_counts_booking_once_per_agenda_row(spark):
    bookings_df = bookings(
        spark,
        "booking_id booked_on visit_type",
        ("1", "1/2/2026", "CONTROL"),
        ("2", "9/2/2026", "control"),
        ("3", "13/2/2026", "CONTROL"),
        ("4", "1/2/2026", "REMISION"),
        ("5", "bad", "CONTROL"),
        appt_date="11/2/2026",
        service="X",
    )
    agenda_df = make_table_df(spark, "agenda", "booking_id", ["1"], ["1"])
    tallies_df = tally_bookings(
        AppointmentInputs(bookings_df, agenda_df, table(spark, "services", [])), False
    )
    assert waits.compute_monthly_wait_stats(tallies_df).collect() == [
        ("202602", "S", "x", "Control", 4, 20, 5.0, 6.0, -2, 10)
    ]


def test_first_visit_trend_uses_28_day_rolling_window(spark):
    appt_dates = [["1/2/2026"], ["28/2/2026"], ["1/3/2026"]]
    bookings_df = bookings(
        spark, "appt_date", *appt_dates, booked_on="31/1/2026", visit_type="PRIMER VEZ"
    )
    assert sorted(
        row[2:] for row in waits.compute_first_visit_trend(bookings_df).collect()
    ) == [
        (day(1), 1, 1.0, 1, 1.0),
        (day(28), 1, 28.0, 2, 14.5),
        (day(1, 3), 1, 29.0, 2, 28.5),
    ]


def test_appointment_before_preferred_date_has_zero_delay(spark):
    preferred_dates = [["4/2/2026"], ["10/2/2026"], ["20/2/2026"], [None]]
    bookings_df = bookings(
        spark, "preferred_date", *preferred_dates, appt_date="10/2/2026"
    )
    assert waits.compute_preferred_date_delay(bookings_df).collect() == [
        ("202602", "S", "M", 3, 2, 2.0, 6)
    ]


def test_utilisation_excludes_cancelled_slots(spark):
    agenda_df = make_table_df(
        spark,
        "agenda",
        "booked_on status duration",
        ("", None, "0:30:0"),
        ("x", "ATENDIDA", "0:20:59"),
        ("x", None, "0:30:0"),
        ("x", "CANCELADA", "1:0:0"),
        ("x", "ATENDIDA", "24:0:0"),
        appt_date="1/2/2026",
    )
    assert slots.compute_utilisation(agenda_df).collect() == [
        ("202602", None, None, 1, 3, 30, 50, 20, 0.25)
    ]


def test_cancellation_is_recovered_by_any_later_attendance_in_same_slot(spark):
    statuses = [
        "CANCELADA",
        "CANCELADA",
        "ATENDIDA",
        "CANCELADA",
        "INCUMPLIDA",
        "CANCELADA",
    ]
    bookings_df = bookings(
        spark,
        "status",
        *zip(statuses),
        appt_date="1/2/2026",
        appt_time="8",
        doctor_name="D",
    )
    assert slots.compute_cancellation_recovery(bookings_df).collect() == [
        ("202602", "S", "M", 4, 3, 2, 0.5)
    ]


def test_rebooking_episode_spans_first_booking_to_attended_visit(spark):
    bookings_df = bookings(
        spark,
        "booked_on appt_date status",
        ("1/2/2026", "5/2/2026", "CANCELADA"),
        ("6/2/2026", "12/2/2026", "ATENDIDA"),
        ("7/2/2026", "12/2/2026", None),
        patient_id="P",
    )
    assert sorted(
        row[2:] for row in patients.build_rebooking_episodes(bookings_df).collect()
    ) == [(1, 2, day(1), day(12), 11), (2, 1, day(7), None, None)]


def test_access_by_locality_counts_each_agenda_match_and_keeps_unmatched_bookings(
    spark,
):
    bookings_df = bookings(
        spark,
        "booking_id status booked_on",
        ("1", "ATENDIDA", "1/2/2026"),
        ("2", "INCUMPLIDA", None),
        ("3", None, None),
        appt_date="5/2/2026",
        patient_id="P",
    )
    agenda_df = make_table_df(
        spark, "agenda", "booking_id", *zip("1112"), locality_name="L"
    )
    assert to_multiset(
        patients.compute_access_by_locality(bookings_df, agenda_df)
    ) == Counter(
        [
            ("202602", "L", None, 4, 1, 3, 1, 0.25, 4.0),
            ("202602", None, None, 1, 1, 0, 0, None, None),
        ]
    )


def test_readmission_window_is_exactly_360_hours(spark):
    stays_df = make_table_df(
        spark,
        "discharges",
        "patient_id admitted_at discharged_at",
        ("P", make_timestamp(1), make_timestamp(2)),
        ("P", make_timestamp(17), make_timestamp(20)),
        ("Q", make_timestamp(1), make_timestamp(2)),
        ("Q", make_timestamp(17, 0, 1), make_timestamp(20, 0, 1)),
        site="S",
    )
    consults_df = make_table_df(
        spark,
        "inpatient_consults",
        "consult_id answered_at",
        (1, make_timestamp(1, 9)),
        (1, make_timestamp(1, 9)),
        (2, make_timestamp(1, 5)),
        stay_id=1,
        requested_at=make_timestamp(1, 6),
    )
    assert inpatient.compute_monthly_metrics(stays_df, consults_df).collect() == [
        ("202602", "S", 4, 2.0, 1, 2, 3.0)
    ]


def make_pharmacy_issues_df(spark):
    return make_table_df(
        spark,
        "pharmacy_issues",
        "issue_id revision issued_at quantity",
        (1, 1, make_timestamp(1), 900),
        (1, 2, make_timestamp(1), 250),
        (2, 1, make_timestamp(1), -8),
        (3, 1, make_timestamp(1), 5),
        (3, 2, make_timestamp(1, month=4), 5),
        store_id=1,
        drug_code="D",
    )


def make_pharmacy_stock_df(spark, *rows):
    defaults = {"store_id": 1, "drug_code": "D", "unit_cost": Decimal("0.10")}
    return make_table_df(
        spark, "pharmacy_stock", "expires_on on_hand", *rows, **defaults
    )


def test_stock_cover_uses_latest_revisions_and_unexpired_lots(spark):
    stock_df = make_pharmacy_stock_df(spark, (day(31, 3), 7), (day(1, 4), 6), (None, 4))
    cover_df = pharmacy.compute_stock_cover(
        make_pharmacy_issues_df(spark), stock_df, *DATE_RANGE
    )
    assert cover_df.collect() == [(1, "D", 242, 10, 7, 5.0)]


def test_demand_is_allocated_to_lots_in_expiry_order(spark):
    # At a demand of 2 units per day, lot 2 supplies 2 units, lot 3 all 3, and lot 4 20 - 5 = 15.
    stock_df = make_pharmacy_stock_df(
        spark,
        (day(31, 3), 7),
        (day(1, 4), 6),
        (day(10, 4), 3),
        (day(10, 4), 30),
        (None, 4),
    )
    risk_df = pharmacy.compute_expiry_risk(
        make_pharmacy_issues_df(spark), stock_df, *DATE_RANGE
    ).orderBy("lot_id")
    assert [row[-2:] for row in risk_df.collect()] == [
        (n, Decimal(n) / 10) for n in (7, 4, 0, 15, 0)
    ]


def make_late_forms_df(spark):
    """Build forms written on 31 January and recorded around local midnight 1 and 15 days later."""
    recorded_timestamps = [
        make_timestamp(1, 5, -1),
        make_timestamp(1, 5),
        make_timestamp(15, 5, -1),
        make_timestamp(15, 5),
    ]
    forms_df = make_table_df(
        spark,
        "record_usage",
        "recorded_at",
        *zip(recorded_timestamps),
        written_at=make_timestamp(31, month=1),
    )
    return {"record_usage": forms_df}


def test_lateness_is_measured_in_local_days_after_month_end(spark):
    assert audits.count_missed_late_rows(make_late_forms_df(spark)).collect() == [
        ("record_usage", "202601", 4, 3, 1, 15)
    ]


def test_extract_includes_only_rows_recorded_before_run_date(spark):
    january = day(1, 1), day(31, 1)
    runs = [
        (1, day(1), *january),
        (1, day(15), *january),
        (2, day(1), *reversed(january)),
    ]
    plan_df = create_literal_df(
        spark, runs, "job_id long, run_date date, window_start date, window_end date"
    )
    volumes_df = audits.compute_extract_volumes(
        plan_df.selectExpr("*", "'record_usage' source"), make_late_forms_df(spark)
    )
    assert sorted(volumes_df.collect()) == [
        (1, day(1), 1, 3),
        (1, day(15), 3, 1),
        (2, day(1), 0, 0),
    ]


def test_truncation_applies_only_above_1000_code_points(spark):
    notes_df = create_literal_df(
        spark, [*zip(["😀" * 1000, "é" * 1001, "", None])], "note string"
    )
    assert audits.compute_truncation_losses({"t": notes_df}).collect() == [
        ("t", "note", 3, 1, 1, 1001, 1013)
    ]


def test_occupancy_does_not_double_count_beds_freed_at_midnight_or_admission_time(
    spark,
):
    stays_df = make_table_df(
        spark,
        "discharges",
        "patient_id admitted_at discharged_at",
        ("P", make_timestamp(1, 8), make_timestamp(2)),
        ("P", make_timestamp(1, 9), make_timestamp(2, 9)),
        ("Q", make_timestamp(2, 9), make_timestamp(2, 10)),
        ("Q", make_timestamp(4), None),
        ("R", make_timestamp(3), make_timestamp(3)),
    )
    occupancy_df = census.compute_bed_occupancy(stays_df, day(5)).orderBy("census_date")
    assert [row[3:] for row in occupancy_df.collect()] == [
        (2, 0, 2, 1, 2),
        (1, 3, 0, 0, 1),
        (0, 0, 0, 0, 0),
        (1, 0, 1, 1, 1),
        (0, 0, 1, 1, 1),
    ]


def test_waiting_list_includes_booking_until_day_before_appointment(spark):
    bookings_df = bookings(
        spark,
        "booked_on appt_date status",
        ("22/1/2026", "3/2/2026", None),
        ("2/2/2026", "9/3/2026", "ATENDIDA"),
        ("1/1/2026", "9/2/2026", "cancelada"),
        ("2/2/2026", "2/2/2026", None),
        patient_id="P",
    )
    waiting_list_df = census.compute_waiting_list(bookings_df, day(1), day(3)).orderBy(
        "list_date"
    )
    assert [row[3:] for row in waiting_list_df.collect()] == [
        (1, 1, 10.0, 10),
        (2, 1, 5.5, 11),
        (1, 1, 1.0, 1),
    ]


def test_follow_ups_and_no_shows_use_exclusive_date_bounds(spark):
    visits = [
        (1, "ATENDIDA"),
        (1, "INCUMPLIDA"),
        (2, "INCUMPLIDA"),
        (5, "INCUMPLIDA"),
        (5, "ATENDIDA"),
    ]
    visits += [(5, "ATENDIDA"), (9, "INCUMPLIDA"), (9, "INCUMPLIDA")]
    booking_rows = [
        (f"{day_of_month}/2/2026", status) for day_of_month, status in visits
    ]
    stays_df = make_table_df(
        spark,
        "discharges",
        "discharged_at",
        [make_timestamp(1, 9)],
        [make_timestamp(5)],
        [None],
        patient_id="P",
    )
    follow_ups_df = patients.find_discharge_follow_ups(
        stays_df, bookings(spark, "appt_date status", *booking_rows, patient_id="P")
    )
    assert [row[3:] for row in follow_ups_df.orderBy("stay_id").collect()] == [
        (5, "M", 4, 1),
        (None, None, None, 2),
    ]


def test_obligation_totals_sum_deduplicated_line_items(spark):
    amount = Decimal(10)
    obligations_df = make_table_df(
        spark,
        "obligations",
        "obligation_id commitment_id amount contractor",
        (1, 1, amount, "b"),
        (1, 1, amount, "Z"),
        (1, 2, amount, None),
        (2, 2, Decimal(-3), "b"),
        (2, None, None, "b"),
    )
    assert contracts.compute_obligation_totals(obligations_df).collect() == [
        (None, None, "Z", 2, 2, 1, 20, -3, 17)
    ]


def test_reconciliation_reports_first_mismatch_per_id(spark):
    columns = "booking_id appt_date status"
    matching_values = ("1/2/2026", "ATENDIDA")
    bookings_df = make_table_df(
        spark,
        "bookings",
        columns,
        *[(key, *matching_values) for key in "13456"],
        ("7", "x", ""),
    )
    agenda_df = make_table_df(
        spark,
        "agenda",
        columns,
        ("2", *matching_values),
        ("3", *matching_values),
        ("3", None, None),
        ("4", "x", None),
        ("5", "1/2/2026", None),
        ("6", "01/02/2026", "atendida"),
        ("7", None, None),
        ("", *matching_values),
    )
    assert sorted(quality.reconcile_ids(bookings_df, agenda_df).collect()) == [
        ("1", 1, 0, "missing_in_agenda"),
        ("2", 0, 1, "missing_in_bookings"),
        ("3", 1, 2, "repeated"),
        ("4", 1, 1, "date_differs"),
        ("5", 1, 1, "status_differs"),
    ]
