"""Test landed file parsing against reference parsers that process one file at a time."""

import random
from collections import Counter

import pytest

from careledger.layouts import AGENDA, BOOKINGS, REPORTS
from careledger.plans.appointments.inputs import AppointmentInputs
from careledger.plans.appointments.summary import summarise
from careledger.plans.appointments.tallies import tally_bookings
from careledger.plans.deliveries import queries
from careledger.plans.deliveries.files import (
    validate_files,
    scan_format,
    scan_preferred_format,
)
from careledger.plans.deliveries.folders import write_folder_reports
from careledger.session import create_literal_df
from careledger.sinks.tables import StoredTable
from careledger.sources.landed import (
    bind_records,
    get_file_verdicts,
    parse_files,
    read_files,
)
from careledger.sources.tables import read_table
from careledger.streaming.queries import stream_landed_reports
from tests.files import (
    csv_bytes,
    validate_and_parse_file,
    build_xlsx_package,
    workbook_bytes,
)
from tests.support import to_multiset, read_stored_rows, table, values


def parse(spark, contents, file_format):
    """Parse two-column files and return the verdict and records of each, in input order."""
    rows = [(index, content, file_format, 2) for index, content in enumerate(contents)]
    parsed_df = parse_files(
        create_literal_df(
            spark, rows, "n int, content binary, format string, width int"
        )
    )
    results = {
        row.n: (row.verdict, []) for row in get_file_verdicts(parsed_df).collect()
    }
    for n, _, *cells in sorted(
        bind_records(parsed_df, ["n", "row_no"], ["a", "b"]).collect()
    ):
        results[n][1].append(tuple(cells))
    return [results[index] for index in range(len(contents))]


def test_csv_parsing_edge_cases(spark):
    # Synthetic files, several of them intentionally corrupt.
    cases = {
        b'\xef\xbb\xbf"h",h\r\n007," a ""b"",\r\n\\"\r\n\r\n"",\n': (
            "ok",
            [("007", ' a "b",\r\n\\'), (None, None)],
        ),
        b'h,h\n5" nail,a\rb': ("ok", [('5" nail', "a\rb")]),
        b"\n\nh,h": ("ok", []),
        b"": ("unreadable", []),
        b"\xef\xbb\xbf\r\n": ("unreadable", []),
        b"h,h\n\xff,b": ("unreadable", []),
        b'h\na,"b': ("unreadable", []),
        b"h,h,h\na,b": ("wrong_width", []),
        b'h,h\n""\n': ("wrong_width", []),
    }
    assert parse(spark, list(cases), "csv") == list(cases.values())


def test_random_csv_matches_reference_parser(spark):
    rng = random.Random(5)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é😀",
        " ",
        "\\",
        "\x85",
        "a,b\n",
    ]
    bodies = ("".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(4000))
    contents = [f"h,h\n{body}".encode() for body in bodies]
    expected = [validate_and_parse_file(content, "csv", 2) for content in contents]
    assert min(Counter(verdict for verdict, _ in expected).values()) > 100
    assert parse(spark, contents, "csv") == expected


def test_large_csv_files_and_fields_are_not_truncated(spark):
    records = [("h", "h"), ('"\r\n' * 200_000, "\r" * 100_000), *[("a", "b")] * 100_000]
    assert parse(spark, [csv_bytes(records)], "csv") == [("ok", records[1:])]


def test_workbook_cell_parsing(spark):
    shared_strings = "<si><t> h </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></si>"
    styles = """<numFmts><numFmt numFmtId="164" formatCode="[$-C0A]d\\-mmm\\-yy"/>
        <numFmt numFmtId="165" formatCode="0 &quot;days&quot;;[Red]0"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="21"/><xf numFmtId="164"/>
        <xf numFmtId="165"/><xf numFmtId="46"/></cellXfs>"""
    rows = """<row r="1"><c r="A1" s="1"/></row>
        <row><c t="s"><v>0</v></c><c t="s"><v>0</v></c><c t="inlineStr"><is><t/></is></c></row>
        <row><c r="B3" t="s"><v>1</v></c></row>
        <row><c s="1"><v>46054.75</v></c><c s="2"><v>0.013888888888888888</v></c></row>
        <row><c s="3"><v>46054</v></c><c s="4"><v>1.50</v></c></row>
        <row><c t="inlineStr"><is><t>a_x000D_&amp;</t></is></c><c s="5"><v>1.5</v></c></row>"""

    def expected_result(date):
        return "ok", [
            (None, "rich"),
            (date, "00:20:00"),
            (date, "1.50"),
            ("a\r&", "36:00:00"),
        ]

    workbooks = [
        build_xlsx_package(rows, shared_strings, styles, use_1904_epoch)
        for use_1904_epoch in (False, True)
    ]
    assert parse(spark, workbooks, "xlsx") == [
        expected_result("01/02/2026"),
        expected_result("02/02/2030"),
    ]


def test_workbook_with_unusual_date_or_time_cells_is_accepted(spark):
    styles = (
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="21"/></cellXfs>'
    )
    expected_by_cell = {
        '<c s="1"><v>20260310</v></c>': "20260310",
        '<c s="2"><v>1E+999</v></c>': "1E+999",
        '<c t="d"><v>08:30:00</v></c>': "08:30:00",
        '<c t="d" s="2"><v>1899-12-31T08:29:59.6</v></c>': "08:30:00",
        '<c t="d" s="1"><v>2026-03-10T08:30:00</v></c>': "10/03/2026",
        '<c t="d" s="1"><v>soon</v></c>': "soon",
    }
    content = build_xlsx_package(
        f"<row>{''.join(expected_by_cell)}</row>" * 2, styles=styles
    )
    files_df = create_literal_df(
        spark, [(content, "xlsx", 6)], "content binary, format string, width int"
    )
    assert parse_files(files_df).select("verdict", "cells").collect() == [
        ("ok", [*expected_by_cell.values()])
    ]
    assert parse_files(files_df, with_records=False).select(
        "row_count", "cells"
    ).first() == (1, None)


def test_workbook_validation(spark):
    # Synthetic files, several of them intentionally corrupt.
    data_rows = [(str(n), None) for n in range(12_000)]
    cases = {
        workbook_bytes([("h", "h"), *data_rows]): ("ok", data_rows),
        workbook_bytes([(None, "h")]): ("ok", []),
        workbook_bytes([("h", None), ("a", "b")]): ("wrong_width", []),
        workbook_bytes([("h", "h"), *data_rows, ("a", "b", "c")]): ("wrong_width", []),
        workbook_bytes([]): ("unreadable", []),
        workbook_bytes([("h", "h")])[:-40]: ("unreadable", []),
        build_xlsx_package("<row><c>"): ("unreadable", []),
        build_xlsx_package('<row><c t="s"><v>3</v></c></row>'): ("unreadable", []),
        b"": ("unreadable", []),
    }
    assert parse(spark, list(cases), "xlsx") == list(cases.values())


def test_workbook_corruption_at_any_offset_does_not_fail_job(spark):
    # Each copy has one intentionally corrupted byte.
    original = workbook_bytes([("h", "h"), ("a", "b")])
    corrupted = [
        original[:i] + bytes([original[i] ^ 0x5A]) + original[i + 1 :]
        for i in range(len(original))
    ]
    for result in parse(spark, corrupted, "xlsx"):
        assert result in [("ok", [("a", "b")]), ("unreadable", [])]


@pytest.fixture(scope="module")
def judged(small):
    """Return the reference verdict and records for each sample file named after a report."""
    results = {}
    for file in read_stored_rows(small, "report_files"):
        report_name, _, extension = file["path"].rpartition("/")[2].partition(".")
        if report_name in REPORTS and extension in ("csv", "xlsx"):
            results[file["path"]] = validate_and_parse_file(
                file["content"], extension, len(REPORTS[report_name])
            )
    return results


def expected_reports_by_folder(reference_results, report_name):
    """Return the report's format and records for each folder whose preferred file is valid."""
    preferred = {}
    for extension in ("xlsx", "csv"):
        suffix = f"/{report_name}.{extension}"
        preferred |= {
            p.removesuffix(suffix): (extension, *reference_results[p])
            for p in reference_results
            if p.endswith(suffix)
        }
    return {
        folder: (extension, rows)
        for folder, (extension, verdict, rows) in preferred.items()
        if verdict == "ok"
    }


def test_file_check_matches_reference_on_sample_data(spark, small, judged):
    expected = {
        file["path"]: ("ignored", None)
        for file in read_stored_rows(small, "report_files")
    }
    expected |= {
        path: (v, len(rows) if v == "ok" else None)
        for path, (v, rows) in judged.items()
    }
    assert to_multiset(queries.landed_file_check(spark, small)) == Counter(
        (p, *v) for p, v in expected.items()
    )


@pytest.mark.parametrize(
    "scan, name",
    [
        (queries.csv_report_scan, "bookings.csv"),
        (queries.workbook_report_scan, "agenda.xlsx"),
    ],
)
def test_scans_match_reference_on_sample_data(spark, small, judged, scan, name):
    expected = Counter(
        (path, row_no, *row)
        for path, (_, rows) in judged.items()
        if path.endswith("/" + name)
        for row_no, row in enumerate(rows, 1)
    )
    assert expected and to_multiset(scan(spark, small)) == expected


@pytest.mark.parametrize("scan", [queries.preferred_report_scan, stream_landed_reports])
def test_preferred_format_scans_match_reference_on_sample_data(
    spark, small, judged, scan
):
    assert to_multiset(scan(spark, small)) == Counter(
        (folder, extension, row_no, *row)
        for folder, (extension, rows) in expected_reports_by_folder(
            judged, "bookings"
        ).items()
        for row_no, row in enumerate(rows, 1)
    )


def test_multi_folder_summary_matches_per_folder_summaries(spark, small, judged):
    preferred = {name: expected_reports_by_folder(judged, name) for name in REPORTS}
    expected = Counter()
    for folder in preferred["bookings"].keys() & preferred["agenda"].keys():
        report_dfs = [
            table(
                spark,
                name,
                [dict(zip(layout, row)) for row in preferred[name][folder][1]],
            )
            for name, layout in REPORTS.items()
        ]
        folder_summary_df = summarise(
            tally_bookings(
                AppointmentInputs(*report_dfs, read_table(spark, small, "services"))
            )
        )
        expected.update((folder, *row) for row in to_multiset(folder_summary_df))
    assert (
        expected
        and to_multiset(queries.landed_folder_reports(spark, small)) == expected
    )


def report(encode, layout, **overrides):
    defaults = {
        "payer": "A",
        "site": "S",
        "appt_date": "1/2/2026",
        "service": "s",
        "booked_on": "1/1/2026",
    }
    return encode([layout, [(defaults | overrides).get(name) for name in layout]])


@pytest.fixture
def landing(spark, tmp_path):
    # Synthetic deliveries; the CSV in `bad` is intentionally truncated.
    contents = {
        "both/bookings.csv": report(csv_bytes, BOOKINGS, booking_id="fresh"),
        "both/bookings.xlsx": report(workbook_bytes, BOOKINGS, booking_id="stale"),
        "2026/é x/bookings.xlsx": report(workbook_bytes, BOOKINGS, booking_id="sheet"),
        "bad/bookings.csv": b'"cut',
        "bad/bookings.xlsx": report(workbook_bytes, BOOKINGS, booking_id="stale"),
        "blank/bookings.csv": b"",
        "blank/bookings.xlsx": report(workbook_bytes, BOOKINGS, booking_id="stale"),
        "none/Bookings.csv": report(csv_bytes, BOOKINGS),
    }
    for path, content in contents.items():
        (tmp_path / "in box" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / path).write_bytes(content)
    return read_files(spark, str(tmp_path / "in box"))


def test_preferred_format_scan_reads_valid_folders_and_lists_rejected_folders(
    spark, landing, out
):
    records_df = scan_preferred_format(landing, "bookings", out).select(
        "folder", "format", "booking_id"
    )
    assert to_multiset(records_df) == Counter(
        [("both", "csv", "fresh"), ("2026/é x", "xlsx", "sheet")]
    )
    rejected_df = (
        StoredTable(spark, out, key="reason").read().select("folder", "reason")
    )
    assert dict(rejected_df.collect()) == {
        "bad": "unreadable",
        "blank": "unreadable",
        "none": "missing",
    }


def test_rejected_files_are_listed_and_quarantined(spark, landing, out):
    assert values(
        scan_format(landing, "bookings", "csv", f"{out}/list"), "booking_id"
    ) == ["fresh"]
    rejected_df = StoredTable(spark, f"{out}/list", key="reason").read()
    assert sorted(values(rejected_df, "path")) == [
        "bad/bookings.csv",
        "blank/bookings.csv",
    ]
    validate_files(landing, f"{out}/held")
    quarantined_df = (
        StoredTable(spark, f"{out}/held", key="verdict")
        .read()
        .select("content", "verdict")
    )
    assert to_multiset(quarantined_df) == Counter(
        [(b'"cut', "unreadable"), (b"", "unreadable")]
    )


def test_rerun_overwrites_only_reprocessed_folders(spark, out):
    services_df = table(spark, "services", [{"service": "s", "service_class": "C"}])

    def write_reports(**payer_by_folder):
        files = [
            {"path": f"{folder}/agenda.csv", "content": report(csv_bytes, AGENDA)}
            for folder in payer_by_folder
        ]
        files += [
            {
                "path": f"{folder}/bookings.xlsx",
                "content": report(workbook_bytes, BOOKINGS, payer=payer),
            }
            for folder, payer in payer_by_folder.items()
            if payer
        ]
        return write_folder_reports(
            table(spark, "report_files", files), services_df, out
        )

    write_reports(a="old", b="old", c="old", d=None)
    tables = write_reports(b="new", c=None, d="new")
    for name in ("summary", "detail"):
        stored_df = tables[name].read().select("folder", "payer")
        assert to_multiset(stored_df) == Counter(
            [("a", "old"), ("b", "new"), ("d", "new")]
        )
    skipped_df = tables["skipped"].read().select("folder", "report", "reason")
    assert to_multiset(skipped_df) == Counter([("c", "bookings", "missing")])
