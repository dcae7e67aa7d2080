"""Synthetic CSV and XLSX builders, and in-memory reference parsers to test the library against."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def csv_bytes(records) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue().encode()


def workbook_bytes(records) -> bytes:
    def render_cell(value):
        return (
            f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>' if value else "<c/>"
        )

    return build_xlsx_package(
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in records)
    )


def build_xlsx_package(
    rows_xml: str, shared_strings: str = "", styles: str = "", date1904: bool = False
) -> bytes:
    """Build a workbook whose first sheet, stored as ``sheet2.xml``, contains the given row XML."""

    def render_relationships(**targets):
        relationships = [
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in targets.items()
        ]
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    parts = {
        "_rels/.rels": render_relationships(r1=("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            r1=("worksheet", "worksheets/sheet1.xml"),
            r2=("worksheet", "/xl/worksheets/sheet2.xml"),
            r3=("styles", "styles.xml"),
            r4=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">
            <workbookPr date1904="{date1904:d}"/>
            <sheets><sheet name="B" r:id="r2"/><sheet name="A" r:id="r1"/></sheets></workbook>""",
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f"""<worksheet xmlns="{SPREADSHEET_NS}">
            <sheetData>{rows_xml}</sheetData></worksheet>""",
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, markup in parts.items():
            package.writestr(name, markup)
    return buffer.getvalue()


def csv_rows(content: bytes) -> list[list[str]]:
    """Parse CSV character by character. Raises ValueError on invalid UTF-8 or an unclosed quote."""
    text = content.decode("utf-8-sig")
    records = []
    fields = []
    field = ""
    state = "start"
    pos = 0
    while pos < len(text):
        character, pos = text[pos], pos + 1
        if state == "quoted":
            if character != '"':
                field += character
            elif text[pos : pos + 1] == '"':
                field, pos = field + '"', pos + 1
            else:
                state = "plain"
        elif character == '"' and state == "start":
            state = "quoted"
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character == "\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif character + text[pos : pos + 1] != "\r\n":
            field, state = field + character, "plain"
    if state == "quoted":
        raise ValueError("ends inside quotes")
    return [*records, [*fields, field]] if fields or state != "start" else records


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """Read the first sheet with a DOM parser, dropping empty rows and trailing empty cells."""
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        if f"xl/{part}" not in package.namelist():
            return []
        return minidom.parseString(package.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            t.data
            for element in node.getElementsByTagName(tag)
            for t in element.childNodes
        )

    sheet_rel_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    (sheet_path,) = [
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_rel_id
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    styles = find_elements("styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    date1904 = [
        p
        for p in find_elements("workbook.xml", "workbookPr")
        if p.getAttribute("date1904") == "1"
    ]
    epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    column_letters = [a + chr(b) for a in ("", "A", "B") for b in range(65, 91)]

    rows = []
    for row in find_elements(sheet_path, "row"):
        cell_values = {}
        for cell in row.getElementsByTagName("c"):
            value = get_text(cell, "v") or get_text(cell, "t")
            number_format = styles[int(cell.getAttribute("s") or 0)].getAttribute(
                "numFmtId"
            )
            if cell.getAttribute("t") == "s":
                value = shared_strings[int(value)]
            elif datetime_format := {"14": "%d/%m/%Y", "21": "%H:%M:%S"}.get(
                number_format
            ):
                value = (epoch + dt.timedelta(float(value), 0.5)).strftime(
                    datetime_format
                )
            if value:
                cell_values[
                    column_letters.index(cell.getAttribute("r").rstrip("0123456789"))
                ] = value
        if cell_values:
            rows.append(
                [cell_values.get(index) for index in range(max(cell_values) + 1)]
            )
    return rows


def validate_and_parse_file(
    content: bytes, file_format: str, width: int
) -> tuple[str, list[tuple]]:
    """Return a file's validation verdict and its data records, with empty cells as None."""
    try:
        rows = csv_rows(content) if file_format == "csv" else sheet_rows(content)
    except (ValueError, zipfile.BadZipFile):
        rows = []
    if not rows:
        return "unreadable", []
    if file_format == "xlsx":
        rows[1:] = [row + [None] * (width - len(row)) for row in rows[1:]]
    if any(len(row) != width for row in rows):
        return "wrong_width", []
    return "ok", [tuple(cell or None for cell in row) for row in rows[1:]]
