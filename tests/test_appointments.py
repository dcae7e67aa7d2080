"""Tests for the appointment job, covering a hand-computed example and edge cases."""

import csv
import datetime as dt
import io
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Observation

from careledger import layouts
from careledger.operators.skew import MIN_CHUNK_ROWS
from careledger.plans.appointments import detail, exports, quality, summary
from careledger.plans.appointments.inputs import AppointmentInputs, get_top_payer
from careledger.plans.appointments.tallies import tally_bookings, tally_detail
from careledger.sinks.parts import ROWS_PER_FILE_CONF
from careledger.sinks.tables import StoredTable
from careledger.sinks.workbooks import WorkbookDatasets
from careledger.sources.tables import table_location
from careledger.storage import ScratchSpace
from tests.files import csv_bytes, sheet_rows, workbook_bytes
from tests.support import (
    Stopped,
    to_multiset,
    local_files,
    settings,
    stop_at_commit,
    table,
    values,
)

COMMON_FIELDS = {
    "site": "NORTE",
    "specialty_name": "MED",
    "doctor_name": "D1",
    "duration": "00:20:00",
}
BOOKINGS_CSV = """booking_id,booked_on,payer,appt_date,appt_time,visit_type,status,affiliation,service
101,01/03/2024,A,05/03/2024,08:00,PRIMER VEZ,CANCELADA,SUBSIDIADO,MEDICINA GENERAL
102,03/03/2024,A,05/03/2024,08:00,PRIMER VEZ,ATENDIDA,SUBSIDIADO,MEDICINA GENERAL
103,04/03/2024,A,05/03/2024,08:00,CONTROL,CANCELADA,CONTRIBUTIVO,MEDICINA GENERAL
104,05/03/2024,A,05/03/2024,08:00,CONTROL,CANCELADA,OTRO,MEDICINA GENERAL
105,28/02/2024,A,05/03/2024,08:20,control,atendida,CONTRIBUTIVO,medicina general
106,06/03/2024,A,05/03/2024,08:40,CONTROL,INATENCION,VINCULADO,MEDICINA GENERAL
107,01/03/2024,B,05/03/2024,,PRIMER VEZ,CANCELADA,OTRO,MEDICINA GENERAL
108,02/03/2024,B,05/03/2024,,,INCUMPLIDA,OTRO,MEDICINA GENERAL
109,01/03/2024,A,05/03/2024,09:00,REMISION,ATENDIDA,VINCULADO,ODONTOLOGIA
110,01/03/2024,A,05/03/2024,09:20,CONTROL,ATENDIDA,OTRO,OPTOMETRIA"""
AGENDA_CSV = """booking_id,booked_on,assignment_type,service
101,01/03/2024,NORMAL,MEDICINA GENERAL
102,03/03/2024,NORMAL,MEDICINA GENERAL
103,04/03/2024,NORMAL,MEDICINA GENERAL
104,05/03/2024,NORMAL,MEDICINA GENERAL
105,28/02/2024,EXTRA,MEDICINA GENERAL
106,06/03/2024,NORMAL,MEDICINA GENERAL
107,01/03/2024,NORMAL,MEDICINA GENERAL
108,02/03/2024,NORMAL,MEDICINA GENERAL
110,01/03/2024,NORMAL,OPTOMETRIA
,,,MEDICINA GENERAL"""
SERVICES_CSV = """service,specialty_group,service_line,service_class
 Medicina General ,General,Med General,Consulta
MEDICINA GENERAL,Dup,Dup,Dup
Odontologia,Oral,,Consulta"""

DAY, N = dt.date(2024, 3, 5), None
EXPECTED_SUMMARY = [
    (
        "A",
        DAY,
        "Consulta",
        "NORTE",
        "Med General",
        6,
        1,
        6,
        2,
        3,
        1,
        0,
        1,
        1,
        0,
        1,
        1,
        0,
        2,
        6,
        4,
        6,
    ),
    (
        "A",
        DAY,
        "Consulta",
        "NORTE",
        "odontologia",
        1,
        N,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
    ),
    (
        "B",
        DAY,
        "Consulta",
        "NORTE",
        "Med General",
        2,
        N,
        2,
        0,
        1,
        0,
        1,
        N,
        N,
        N,
        N,
        N,
        N,
        1,
        4,
        0,
        0,
    ),
]


def parse_csv_rows(text, **constants):
    return [row | constants for row in csv.DictReader(io.StringIO(text))]


SAMPLE_TABLES = {
    "bookings": parse_csv_rows(BOOKINGS_CSV, patient_id="P", **COMMON_FIELDS),
    "agenda": parse_csv_rows(AGENDA_CSV, **COMMON_FIELDS),
    "services": parse_csv_rows(SERVICES_CSV),
}


def make_appointment_inputs(spark, **overrides):
    return AppointmentInputs(
        *[
            table(spark, name, rows)
            for name, rows in (SAMPLE_TABLES | overrides).items()
        ]
    )


def make_booking(booking_id, status, **overrides):
    return (
        SAMPLE_TABLES["bookings"][0]
        | {"booking_id": booking_id, "status": status}
        | overrides
    )


def build_detail_report(inputs):
    return detail.detail_report(detail.build_appointment_rows(inputs))


def test_reports_match_hand_computed_results(spark):
    inputs = make_appointment_inputs(spark)
    appointments_df = detail.build_appointment_rows(inputs)
    labels_df = detail.detail_report(appointments_df).select(
        "booking_id", "wait_days", "rebooking"
    )
    assert to_multiset(labels_df) == Counter(
        [
            ("101", 4, "Cancelada"),
            ("102", 2, "Reprogramada"),
            ("103", 1, "No Reprogramada"),
            ("104", 0, "Reprogramada"),
            ("105", 6, "Atendida"),
            ("106", -1, "Inatencion"),
            ("107", 4, "Cancelada"),
            ("108", 3, "Incumplida"),
            ("109", 4, "Atendida"),
            ("110", 4, "Atendida"),
            (None, None, None),
        ]
    )
    assert sorted(values(detail.unmapped_report(appointments_df), "booking_id")) == [
        "109",
        "110",
    ]
    assert sorted(values(detail.visit_type_report(appointments_df), "booking_id")) == [
        "108",
        "109",
    ]
    assert to_multiset(summary.summarise(tally_bookings(inputs))) == Counter(
        EXPECTED_SUMMARY
    )


def test_cancellation_duplicated_by_agenda_join_is_labelled_rebooked(spark):
    agenda = [
        {"booking_id": "1", "booked_on": "x", "assignment_type": t}
        for t in ("EXTRA", "NORMAL")
    ]
    inputs = make_appointment_inputs(
        spark, bookings=[make_booking("1", "CANCELADA")], agenda=agenda
    )
    labels = dict(
        build_detail_report(inputs).select("assignment_type", "rebooking").collect()
    )
    assert labels == {"Extra": "Cancelada", "Normal": "Reprogramada"}


def test_booking_ids_sort_lexicographically(spark):
    inputs = make_appointment_inputs(
        spark,
        bookings=[make_booking("9", "CANCELADA"), make_booking("10", "ATENDIDA")],
        agenda=[],
    )
    labels = dict(
        build_detail_report(inputs).select("booking_id", "rebooking").collect()
    )
    assert labels == {"10": "Atendida", "9": "No Reprogramada"}


def test_service_lookup_is_null_safe(spark):
    bookings = [make_booking("1", None, service=None)]
    services = [{"service_class": "Sin"}]
    inputs = make_appointment_inputs(
        spark, bookings=bookings, agenda=[], services=services
    )
    assert values(build_detail_report(inputs), "service_class") == ["Sin"]


def test_payer_filter_excludes_other_payers_cancellations(spark):
    inputs = make_appointment_inputs(
        spark,
        bookings=[
            make_booking("1", "CANCELADA"),
            make_booking("2", "ATENDIDA", payer="B"),
        ],
        agenda=[
            {
                "booking_id": "2",
                "booked_on": "x",
                "payer": "B",
                "assignment_type": "EXTRA",
            }
        ],
    )
    all_payers_df = summary.summarise(tally_bookings(inputs))
    assert values(all_payers_df.filter("payer = 'B'"), "effective") == [-1]
    assert values(
        summary.summarise(tally_bookings(inputs.for_payer("B"))), "effective"
    ) == [0]
    assert get_top_payer(inputs.bookings) == "A"


def test_weighted_summary_matches_detail_regardless_of_partitioning(spark, awkward):
    inputs = AppointmentInputs.from_tables(spark, awkward)
    repartitioned = AppointmentInputs(
        inputs.bookings.repartition(5),
        inputs.agenda.repartition(3),
        inputs.services.repartition(2),
    )
    expected = to_multiset(summary.summarise(tally_detail(build_detail_report(inputs))))
    assert (
        expected
        and to_multiset(summary.summarise(tally_bookings(repartitioned))) == expected
    )


def test_agenda_excerpt_keeps_all_open_slots_and_detects_hot_keys(spark, as_if_large):
    open_slots = [
        {},
        {},
        {"booked_on": "", "booking_id": ""},
        {"booking_id": "7", "site": ""},
    ]
    booked_slots = [
        {"booking_id": key, "booked_on": " "} for key in [None, "", *["7"] * 900]
    ]
    inputs = make_appointment_inputs(spark, agenda=open_slots + booked_slots)
    with settings(spark, {MIN_CHUNK_ROWS: 200}), ScratchSpace(spark, "test") as scratch:
        excerpt = detail.excerpt_agenda(inputs, scratch)
        assert excerpt.rows.count() < 300
        open_slots_df = detail.select_open_slots(excerpt.rows, "row_ord")
        assert sorted(values(open_slots_df, "row_ord")) == [1, 2, 3, 4]
    assert excerpt.sample.hot_groups(["booking_id"])["booking_id"].to_pylist() == ["7"]


@pytest.fixture
def files(tmp_path):
    """Return a writer for the sample tables: bookings and services as CSV, agenda as XLSX."""

    def write_inputs(**overrides):
        for name, layout, encode, extension in [
            ("bookings", layouts.BOOKINGS, csv_bytes, "csv"),
            ("agenda", layouts.AGENDA, workbook_bytes, "xlsx"),
            ("services", layouts.SERVICES, csv_bytes, "csv"),
        ]:
            records = [
                [row.get(column) for column in layout]
                for row in (SAMPLE_TABLES | overrides)[name]
            ]
            (tmp_path / f"{name}.{extension}").write_bytes(
                encode([["any"] * len(layout), *records])
            )
        return [str(tmp_path / name) for name in SAMPLE_TABLES]

    return write_inputs


def test_job_writes_five_workbooks_and_rerun_overwrites_them(
    spark, files, out, monkeypatch
):
    sizes_df = exports.run_appointment_job(spark, *files(), out)
    assert to_multiset(sizes_df) == Counter(
        [
            ("detail", 11, 48),
            ("open_slots", 1, 9),
            ("unmapped", 2, 46),
            ("visit_type_errors", 2, 46),
            ("summary", 3, 22),
        ]
    )
    published = WorkbookDatasets(spark, f"{out}/reports")
    header, *rows = sheet_rows(local_files(published, "detail")[0].read_bytes())
    assert header == list(layouts.DETAIL_HEADERS.values())
    assert [row[0] for row in rows] == [
        *"101 102 103 104 105 106 109 110 107 108".split(),
        None,
    ]
    assert rows[0][1] == "01/03/2024"

    single_booking_paths = files(bookings=SAMPLE_TABLES["bookings"][:1], agenda=[])
    with stop_at_commit(monkeypatch), pytest.raises(Stopped):
        exports.run_appointment_job(spark, *single_booking_paths, out)
    assert to_multiset(published.read(["summary"]).drop("dataset")) == Counter(
        EXPECTED_SUMMARY
    )

    sizes_df = exports.run_appointment_job(spark, *single_booking_paths, out)
    assert values(sizes_df, "row_count") == [1, 0, 0, 0, 1]
    (header,) = sheet_rows(local_files(published, "unmapped")[0].read_bytes())
    assert len(header) == 46


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_large_inputs_fill_sheets_and_preserve_rows(
    spark, request, as_if_large, out, tables
):
    data_dir = request.getfixturevalue(tables)
    inputs = AppointmentInputs.from_tables(spark, data_dir)
    # Keep the sample small so an excerpt contains little beyond its required rows.
    with settings(spark, {MIN_CHUNK_ROWS: 20_000, ROWS_PER_FILE_CONF: 400}):
        exports.run_appointment_job(
            spark, *[table_location(data_dir, n) for n in SAMPLE_TABLES], out
        )
        with ScratchSpace(spark, "test") as scratch:
            observation = Observation()
            reports = exports.build_reports(inputs, scratch, counted=observation)
            row_counts = {name: df.count() for name, df in reports.items()}
    assert observation.get | {"summary": row_counts["summary"]} == row_counts
    published = WorkbookDatasets(spark, f"{out}/reports")
    for name, count in row_counts.items():
        rows_per_sheet = [
            part.rows for part in published.manifest().pieces if part.dataset == name
        ]
        assert sum(rows_per_sheet) == count and set(rows_per_sheet[:-1]) <= {400}
    assert to_multiset(published.read(["open_slots"]).drop("dataset")) == to_multiset(
        reports["open_slots"]
    )
    invalid_df = StoredTable(spark, f"{out}/invalid_rows", key="report").read()
    assert to_multiset(invalid_df) == to_multiset(
        quality.find_invalid_rows(inputs.reports)
    )


def test_invalid_date_is_reported_or_fails_strict_run_before_writing(spark, files, out):
    input_paths = files(
        bookings=[make_booking("1", "ATENDIDA", birth_date="31/02/2000")]
    )
    with pytest.raises(quality.InvalidValueError, match="birth_date"):
        exports.run_appointment_job(spark, *input_paths, out, strict=True)
    assert not Path(out).exists()
    exports.run_appointment_job(spark, *input_paths, out)
    invalid_df = StoredTable(spark, f"{out}/invalid_rows", key="report").read()
    assert to_multiset(invalid_df.select("report", "birth_date")) == Counter(
        [("bookings", "31/02/2000")]
    )


def test_strict_validation_writes_invalid_rows_before_raising(spark, out):
    reports = make_appointment_inputs(
        spark, agenda=[{"duration": "24:00:00", "site": "SUR"}]
    ).reports
    with pytest.raises(quality.InvalidValueError, match="agenda row 1"):
        quality.validate_reports(reports, out, strict=True)
    assert values(StoredTable(spark, out, key="report").read(), "site") == ["SUR"]
    assert quality.validate_reports(
        make_appointment_inputs(spark).reports, out, strict=True
    ).isEmpty()


def test_summary_workbook_has_expected_headers_and_typed_cells(spark, out):
    published = exports.export_summary(
        summary.summarise(tally_bookings(make_appointment_inputs(spark))), out
    )
    (file,) = local_files(published, "summary")
    header, first_row, second_row, _ = sheet_rows(file.read_bytes())
    assert header == list(layouts.SUMMARY_HEADERS.values())[:22]
    assert first_row[:7] == [
        "A",
        "05/03/2024",
        "Consulta",
        "NORTE",
        "Med General",
        "6",
        "1",
    ]
    assert second_row[6] is None
