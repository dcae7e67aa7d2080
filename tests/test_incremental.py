"""Incremental updates match a full recomputation and rewrite only the affected partitions."""

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest

from careledger.plans.appointments.inputs import AppointmentInputs
from careledger.plans.appointments.summary import summarise
from careledger.plans.appointments.tallies import tally_bookings
from careledger.plans.extracts.selections import current_issues
from careledger.plans.incremental import corrections, periods, summaries
from careledger.sources.tables import read_table
from tests.support import Stopped, to_multiset, stop_at_commit, table, values


def make_issue(issue_id, revision, month, recorded_at=dt.datetime(2026, 1, 1)):
    issued_at = dt.datetime(2026, month, 5) if month else None
    return {
        "issue_id": issue_id,
        "revision": revision,
        "issued_at": issued_at,
        "recorded_at": recorded_at,
    }


def read_stored_revisions(stored):
    return sorted(
        to_multiset(stored.read().select("period", "issue_id", "revision")).elements()
    )


def get_changed_partitions(before, stored):
    after = stored.locations()
    return {
        name
        for name in before.keys() | after.keys()
        if before.get(name) != after.get(name)
    }


def test_republish_is_atomic_and_drops_empty_partitions(spark, out, monkeypatch):
    issues_df = table(spark, "pharmacy_issues", [make_issue(n, 1, n) for n in range(4)])
    stored = periods.publish_periods(issues_df, "issued_at", out)
    before = stored.locations()
    corrected_df = table(
        spark, "pharmacy_issues", [make_issue(1, 2, 1), make_issue(3, 2, 3)]
    )
    with stop_at_commit(monkeypatch), pytest.raises(Stopped):
        periods.publish_periods(corrected_df, "issued_at", out, ["202601", "202602"])
    assert not get_changed_partitions(before, stored)
    periods.publish_periods(corrected_df, "issued_at", out, ["202601", "202602"])
    assert read_stored_revisions(stored) == [("202601", 1, 2), ("202603", 3, 1)]
    assert get_changed_partitions(before, stored) == {"202601", "202602"}


def test_refresh_applies_corrections_only_to_months_in_lookback_window(spark, out):
    corrected_at = dt.datetime(2026, 3, 2)
    issues_df = table(
        spark,
        "pharmacy_issues",
        [
            make_issue(1, 1, 1),
            make_issue(1, 2, 1, corrected_at),
            make_issue(2, 1, 2),
            make_issue(2, 2, 3, corrected_at),
        ],
    )

    def refresh(day, lookback_days):
        return periods.refresh_periods(
            issues_df,
            "issued_at",
            out,
            dt.date(2026, 3, day),
            lookback_days,
            current_issues,
        )

    before = refresh(1, None).locations()
    assert read_stored_revisions(refresh(16, 15)) == [
        ("202601", 1, 1),
        ("202602", 2, 1),
        ("202603", 2, 2),
    ]
    assert read_stored_revisions(stored := refresh(15, 15)) == [
        ("202601", 1, 1),
        ("202603", 2, 2),
    ]
    assert get_changed_partitions(before, stored) == {"202602", "202603"}


def test_initial_load_covers_full_date_range(spark, out):
    boundary_rows = [
        {"issued_at": timestamp, "recorded_at": dt.datetime.min}
        for timestamp in (dt.datetime.min, dt.datetime.max)
    ]
    issues_df = table(spark, "pharmacy_issues", boundary_rows)
    stored = periods.refresh_periods(
        issues_df, "issued_at", out, dt.date(2026, 3, 1), None
    )
    assert sorted(stored.locations()) == ["000101", "999912"]


def test_upsert_moves_corrected_issues_and_skips_unaffected_partitions(
    spark, out, monkeypatch
):
    def upsert(*rows):
        return corrections.upsert_issues(
            table(spark, "pharmacy_issues", list(rows)), out
        )

    stored = upsert(
        make_issue(1, 1, 1),
        make_issue(2, 5, 2),
        make_issue(3, 1, 3),
        make_issue(4, 1, 3),
    )
    before = stored.locations()
    load = [
        make_issue(1, 2, None),
        make_issue(1, 2, None),
        make_issue(2, 4, 4),
        make_issue(3, 2, 3),
    ]
    with stop_at_commit(monkeypatch), pytest.raises(Stopped):
        upsert(*load)
    upsert(*load)
    assert read_stored_revisions(stored) == [
        ("202602", 2, 5),
        ("202603", 3, 2),
        ("202603", 4, 1),
        ("undated", 1, 2),
    ]
    assert get_changed_partitions(before, stored) == {"202601", "202603", "undated"}
    assert not get_changed_partitions(stored.locations(), upsert(*load))


def test_upsert_is_independent_of_load_order(spark, awkward, out, as_if_large):
    issues_df = read_table(spark, awkward, "pharmacy_issues")
    for remainder in (2, 0, 1):
        stored = corrections.upsert_issues(
            issues_df.filter(f"revision % 3 = {remainder}"), out
        )
    assert to_multiset(stored.read().select(*issues_df.columns)) == to_multiset(
        corrections.get_latest_revisions(issues_df)
    )


def test_incremental_loads_match_full_summary_after_failure_and_replays(
    spark, awkward, out, monkeypatch, as_if_large
):
    inputs = AppointmentInputs.from_tables(spark, awkward)
    is_late = "appt_date <=> '01/02/2026'"
    first_load, second_load = (
        replace(inputs, bookings=inputs.bookings.filter(c))
        for c in (f"NOT {is_late}", is_late)
    )
    before = summaries.ingest_load(first_load, 1, out).result.locations()
    with stop_at_commit(monkeypatch, 2), pytest.raises(Stopped):
        summaries.ingest_load(second_load, 2, out)
    for load_id, load in [(2, second_load), (2, second_load), (1, first_load)]:
        stored = summaries.ingest_load(load, load_id, out)
    assert to_multiset(stored.read().drop("last_load")) == to_multiset(
        summarise(tally_bookings(inputs))
    )
    assert get_changed_partitions(before, stored.result) == {"20260201"}
    assert (
        stored.read()
        .filter("last_load <> if(appt_date = DATE '2026-02-01', 2, 1)")
        .isEmpty()
    )
    assert stored.received.read().count() == inputs.bookings.count()


def test_lookup_update_restates_only_days_with_changed_services(spark, out):
    service_by_date = {
        "1/2/2026": "same",
        "2/2/2026": " MOVED",
        "3/2/2026": "dropped",
        "4/2/2026": None,
    }
    bookings_df = table(
        spark,
        "bookings",
        [
            {"appt_date": d, "service": s, "payer": "A", "site": "S"}
            for d, s in service_by_date.items()
        ],
    )

    def build_lookup(service_classes):
        return table(
            spark,
            "services",
            [
                {"service": s, "service_line": "L", "service_class": c}
                for s, c in service_classes.items()
            ],
        )

    inputs = AppointmentInputs(
        bookings_df,
        table(spark, "agenda", []),
        build_lookup({"same": "C", "moved": "C", "dropped": "C"}),
    )
    updated_lookup_df = build_lookup({"Same": "C", "moved": "D", None: "C"})
    stored = summaries.publish_summary(inputs, out)
    before = stored.locations()
    changes_df = summaries.restate_summary(inputs, updated_lookup_df, out)
    assert to_multiset(
        changes_df.selectExpr(
            "day(appt_date)", "service_class", "assigned_before", "assigned_after"
        )
    ) == Counter([(2, "C", 1, 0), (2, "D", 0, 1), (3, "C", 1, 0), (4, "C", 0, 1)])
    assert get_changed_partitions(before, stored) == {
        "20260202",
        "20260203",
        "20260204",
    }
    assert to_multiset(stored.read().drop("day")) == to_multiset(
        summarise(tally_bookings(replace(inputs, services=updated_lookup_df)))
    )
    for next_lookup_df in (build_lookup({"same": "E", "moved": "C"}), inputs.services):
        summaries.restate_summary(inputs, next_lookup_df, out)
        expected_df = summarise(
            tally_bookings(replace(inputs, services=next_lookup_df))
        )
        assert to_multiset(stored.read().drop("day")) == to_multiset(expected_df)


def make_services_lookup(spark, service_classes):
    return table(
        spark,
        "services",
        [{"service": s, "service_class": c} for s, c in service_classes],
    )


def test_lookup_update_recomputes_only_affected_service_lines_and_same_slot_bookings(
    spark, out, monkeypatch
):
    def booking(booking_id, service, status, time, date="1/2/2026"):
        slot = {
            "site": "S",
            "specialty_name": "M",
            "doctor_name": "D",
            "appt_time": time,
        }
        details = {
            "booking_id": booking_id,
            "service": service,
            "status": status,
            "payer": "A",
        }
        return slot | details | {"appt_date": date}

    bookings = [
        booking("1", "same", "CANCELADA", "08:00", date="01/02/2026"),
        booking("2", "moved", "ATENDIDA", "08:00"),
        booking("3", "same", "ATENDIDA", "09:00"),
        booking("4", "same", "ATENDIDA", "10:00"),
    ]
    lookup_df = make_services_lookup(spark, [("same", "C"), ("moved", "C")])
    source_dfs = table(spark, "bookings", bookings), table(spark, "agenda", [])
    inputs = AppointmentInputs(*source_dfs, lookup_df)
    stored = summaries.publish_summary(inputs, out)
    recomputed_ids = []

    def spy_tally_bookings(tally_inputs):
        recomputed_ids.extend(values(tally_inputs.bookings, "booking_id"))
        return tally_bookings(tally_inputs)

    monkeypatch.setattr(summaries, "tally_bookings", spy_tally_bookings)
    summaries.restate_summary(
        inputs, make_services_lookup(spark, [("same", "C"), ("moved", "D")]), out
    )
    assert sorted(recomputed_ids) == ["1", "2"]
    summary_df = stored.read().select(
        "service_class", "service_line", "assigned", "rebooked"
    )
    assert to_multiset(summary_df) == Counter(
        [("C", "same", 3, 0), ("D", "moved", 1, 1)]
    )


def test_restatement_on_edge_cases_matches_full_recompute_and_is_idempotent(
    spark, awkward, out, as_if_large
):
    def make_service_row(service, service_class, service_line="L"):
        return {
            "service": service,
            "service_class": service_class,
            "service_line": service_line,
        }

    unchanged_rows = [
        make_service_row("general", "C"),
        make_service_row("null", "C", None),
        make_service_row("NULL", "ignored"),
    ]
    initial_rows = [
        *unchanged_rows,
        make_service_row("odontologia", "C"),
        make_service_row(" ", "C", ""),
        make_service_row(None, "D"),
    ]
    updated_rows = [
        *unchanged_rows,
        make_service_row("odontologia", None),
        make_service_row("odontología", "C"),
        make_service_row("", "E"),
    ]
    inputs = AppointmentInputs.from_tables(spark, awkward)
    inputs = replace(inputs, services=table(spark, "services", initial_rows))
    stored = summaries.publish_summary(inputs, out)
    updated_lookup_df = table(spark, "services", updated_rows)
    assert not summaries.restate_summary(inputs, updated_lookup_df, out).isEmpty()
    expected_df = summarise(tally_bookings(replace(inputs, services=updated_lookup_df)))
    assert to_multiset(stored.read().drop("day")) == to_multiset(expected_df)
    before = stored.locations()
    assert summaries.restate_summary(inputs, updated_lookup_df, out).isEmpty()
    assert not get_changed_partitions(before, stored)
