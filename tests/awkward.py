"""Small synthetic tables of edge cases: hot keys, ties, nulls, blanks and boundary timestamps."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table

_REPORT_COLUMN_VALUES = {
    "booking_id": ["7"] * 8
    + [None, "", "9", "10", "007", "😀", "\uffee", *map(str, range(20, 30))],
    "booked_on": [
        "1/1/2026",
        "20/01/2026",
        "05/02/2026",
        "9/3/2026",
        "31/02/2026",
        " ",
        "",
        None,
    ],
    "appt_date": ["1/2/2026", "01/02/2026"] * 4
    + ["28/2/2026", "9/3/2026", "1/2/2026\n", "", None],
    "birth_date": ["29/02/2000", "1/1/1890", "29/02/1900", None],
    "preferred_date": ["30/1/2026", "2/2/2026", "2026-01-30", None],
    "appt_time": ["08:00"] * 8 + ["8:00", "", None],
    "site": ["NORTE"] * 8 + ["norte", "SUR", "", None],
    "specialty_name": ["MED"] * 8 + ["ODO", None],
    "doctor_name": ["D1"] * 8 + ["D2", None],
    "doctor_id": ["M1", "M2", "", None],
    "payer": ["A"] * 4 + ["a", "B", "", None],
    "patient_id": ["P1"] * 4 + ["P2", "P3", "", None],
    "status": [
        "CANCELADA",
        "cancelada",
        "ATENDIDA",
        "Atendida",
        "INATENCION",
        "INATENCIÓN",
        "INCUMPLIDA",
        "REPROGRAMADA",
        "no reprogramada",
        "SITE",
        "a.b`c",
        " CANCELADA",
        "",
        None,
    ],
    "visit_type": [
        "PRIMER VEZ",
        "primer vez",
        "CONTROL",
        "REMISION",
        "1RA VEZ",
        "",
        None,
    ],
    "affiliation": [
        "SUBSIDIADO",
        "contributivo",
        "VINCULADO",
        "OTRO",
        "NO_ASEGURADO",
        "",
        None,
    ],
    "assignment_type": ["EXTRA", "normal", "OTRA", "", None],
    "duration": ["00:20:00", "1:2:3", "24:00:00", "00:60:00", "20", "", None],
    "service": ["GENERAL"] * 4
    + ["\tgeneral\xa0", "Odontología", "odontologia", "null", " ", "", None],
    "nationality": ["CO", "VE", "", None],
    "locality_name": ["L1", "L2", None],
    "patient_name": ['Ana "la" <Díaz> & _x0041_', "two\r\nlines\x01", None],
}
_NOTE_VALUES = [
    "",
    None,
    " a ",
    "😀" * 1000,
    "é" * 1001,
    'q"\\,\r\n\t\x00\x1f',
    "_x000D_ &amp; <b>",
]
_BOUNDARY_DATES = [
    dt.datetime(2025, 12, 31),
    dt.datetime(2026, 1, 17),
    dt.datetime(2026, 2, 1),
    dt.datetime(2026, 2, 16),
    dt.datetime(2026, 3, 1),
    dt.datetime(2026, 3, 8, 2, 30),
    dt.datetime(2026, 3, 10),
    dt.datetime(2026, 4, 1),
]
_MICROSECOND_OFFSETS = [dt.timedelta(microseconds=n) for n in (-1, 0, 0, 1)]
_EVENT_TIMESTAMPS = [
    day + offset for day in _BOUNDARY_DATES for offset in _MICROSECOND_OFFSETS
] + [dt.datetime(2000, 1, 1), None]
_RUN_TIME_OFFSETS = [
    dt.timedelta(hours=h, minutes=m)
    for h, m in ((5, 0), (6, 10), (7, 0), (7, 30), (8, 0))
]
_RECORDED_TIMESTAMPS = [
    day + run_time + offset
    for day in _BOUNDARY_DATES
    for run_time in _RUN_TIME_OFFSETS
    for offset in _MICROSECOND_OFFSETS
]
_DECIMAL_VALUES = [
    Decimal("0.01"),
    Decimal("-12.50"),
    Decimal("1234567890123456.78"),
    None,
]
_CODE_VALUES = ["001"] * 3 + ["002", "", None]
_COUNT_VALUES = [3, 1, 0, -2, None]


def write_edge_case_tables(folder: Path, rows: int = 240) -> str:
    rng = random.Random(11)

    def sample_rows(count: int = rows, **column_values) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(count)
        ]

    def add_key_and_duplicates(key: str, records: list[dict]) -> list[dict]:
        keyed = [{key: index} | row for index, row in enumerate(records)]
        return keyed + keyed[:1] * (rows // 2) + keyed[:20]

    mapping_values = ["X", "Y", "Y", " ", "", None]
    issues = sample_rows(
        store_id=[1, 2, None],
        drug_code=_CODE_VALUES,
        issued_at=_EVENT_TIMESTAMPS,
        quantity=_COUNT_VALUES,
        amount=_DECIMAL_VALUES,
        directions=_NOTE_VALUES,
        recorded_at=_RECORDED_TIMESTAMPS,
    )
    tables = {
        "bookings": sample_rows(**_REPORT_COLUMN_VALUES),
        "agenda": sample_rows(rows // 4, **_REPORT_COLUMN_VALUES),
        "services": [
            {
                "service": " General",
                "specialty_group": "G",
                "service_line": "L",
                "service_class": "C",
            },
            {"service": "\t", "service_class": "C"},
            *sample_rows(
                8,
                service=["GENERAL", "odontología", " ", "", None],
                specialty_group=mapping_values,
                service_line=mapping_values,
                service_class=mapping_values,
            ),
        ][:rows],
        "report_files": [
            {
                "path": f"d{index}/notes.txt",
                "landed_at": _BOUNDARY_DATES[0],
                "share_url": url,
                "content": b"",
            }
            for index, url in enumerate([None, "", "a?b?c", "a#b", "?"][:rows])
        ],
        "extract_jobs": sample_rows(
            rows // 8,
            name=["a", "a", "b/../é", "", None],
            format=["csv", "xlsx", "pdf", None],
            source=[
                "discharges",
                "record_usage",
                "agenda",
                "pharmacy_stock",
                "obligations",
                "x",
                None,
            ],
            start_day=[-1, -15, -75, 3, None],
            end_day=[-1, -1, 5, None],
            add_day=[0, 1, 1, None],
            monthly=[True, False, None],
            fixed_year=[None, None, None, 2026],
            grain=["range", "month", "year", "snapshot", "Snapshot", None],
        ),
        "discharges": sample_rows(
            patient_id=_CODE_VALUES,
            site=_CODE_VALUES,
            admitted_at=_EVENT_TIMESTAMPS,
            discharged_at=_EVENT_TIMESTAMPS,
            summary_note=_NOTE_VALUES,
            recorded_at=_RECORDED_TIMESTAMPS,
        ),
        "inpatient_consults": add_key_and_duplicates(
            "consult_id",
            sample_rows(
                stay_id=[1, 1, 1, 2, 3, 999, None],
                site=_CODE_VALUES,
                requested_at=_EVENT_TIMESTAMPS,
                answered_at=_EVENT_TIMESTAMPS,
                reason=_NOTE_VALUES,
                reply=_NOTE_VALUES,
                recorded_at=_RECORDED_TIMESTAMPS,
            ),
        ),
        "production_lines": sample_rows(
            line_id=[1] * 20 + list(range(40)),
            invoice_no=_CODE_VALUES,
            patient_id=_CODE_VALUES,
            site=_CODE_VALUES,
            diagnosis_code=_CODE_VALUES,
            served_at=_EVENT_TIMESTAMPS,
            quantity=_COUNT_VALUES,
            amount=_DECIMAL_VALUES,
            remark=_NOTE_VALUES,
            recorded_at=_RECORDED_TIMESTAMPS,
        ),
        "record_usage": add_key_and_duplicates(
            "entry_id",
            sample_rows(
                record_kind=["history", "register", "History", "", None],
                doctor_id=_CODE_VALUES,
                site=_CODE_VALUES,
                written_at=_EVENT_TIMESTAMPS,
                remark=_NOTE_VALUES,
                recorded_at=_RECORDED_TIMESTAMPS,
            ),
        ),
        "pharmacy_issues": add_key_and_duplicates(
            "revision",
            [
                row | {"issue_id": rng.choice([1] * 20 + list(range(40)))}
                for row in issues
            ],
        ),
        "pharmacy_stock": sample_rows(
            store_id=[1, 3, None],
            drug_code=_CODE_VALUES,
            on_hand=_COUNT_VALUES,
            unit_cost=_DECIMAL_VALUES,
            expires_on=[
                dt.date(2026, 3, 31),
                dt.date(2026, 4, 1),
                dt.date(1900, 1, 1),
                None,
            ],
            storage_note=_NOTE_VALUES,
        ),
        "obligations": sample_rows(
            obligation_id=[1, 2],
            contract_no=_CODE_VALUES,
            fiscal_year=[2025, 2026, None],
            issued_on=[dt.date(2025, 12, 31), None],
            amount=_DECIMAL_VALUES,
            subject=_NOTE_VALUES,
        ),
    }
    for name, records in tables.items():
        pq.write_table(arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)
