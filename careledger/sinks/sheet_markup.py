"""Executor-side helpers that convert between Arrow string columns and XLSX worksheet XML."""

from __future__ import annotations

import html
import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

# Cell kinds. The numbers index the cell styles below.
TEXT, NUMBER, DATE, TIMESTAMP = None, 0, 1, 2

# Cap the sheet size to avoid ZIP64, which some readers reject.
_MAX_SHEET_BYTES = 1_900_000_000
# Replaced by the row number once the row's position is known. Cannot occur in escaped text.
_ROW_PLACEHOLDER = "<>"
# Number of XML bytes to read at a time.
_BLOCK_BYTES = 1 << 20

_SHEET_PATH = "xl/worksheets/sheet1.xml"
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_NS}/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NS}">
<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="1"><fill><patternFill patternType="none"/></fill></fills>
<borders count="1"><border/></borders><cellStyleXfs count="1"><xf numFmtId="0"/></cellStyleXfs>
<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>
<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}

# XML special characters are escaped as entities. Characters that are illegal in XML use the OOXML
# `_x0001_` escape, as does an underscore that would otherwise be parsed as the start of one.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_UNSAFE_CHAR_PATTERN = re.compile(
    r"[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_ESCAPE_PATTERN = re.compile(r"&[#\w]+;|_x([0-9A-F]{4})_")
# Captures nothing for a null cell; otherwise captures the value with its leading `>`.
_CELL_PATTERN = re.compile(rb'<c r="\w+"(?:/>|[^>]*><(?:v|is><t[^>]*)(>[^<]*))')


def open_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow filesystem and a path within it."""
    scheme, rest = location.split(":", 1)
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    filesystem, base_path = FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, f"{base_path.rstrip('/')}/{path}"


def open_file(location: str) -> BinaryIO:
    """Open the file at a fully qualified URI for random-access reads."""
    filesystem, path = open_filesystem(location)
    return filesystem.open_input_file(path)


def render_row_xml(
    columns: Sequence[pa.Array], kinds: Sequence[int | None]
) -> list[bytes]:
    """Render the XML for each row of a batch, processing one column at a time."""
    cells = [
        _render_cells(
            column.cast(pa.string()),
            kind,
            f'<c r="{_column_letters(index)}{_ROW_PLACEHOLDER}"',
        )
        for index, (column, kind) in enumerate(zip(columns, kinds))
    ]
    rows = pc.binary_join_element_wise(
        f'<row r="{_ROW_PLACEHOLDER}">', *cells, "</row>", ""
    )
    return rows.cast(pa.binary()).to_pylist()


def write_sheet(
    location: str, header: bytes, rows: Iterator[bytes], max_rows: int
) -> int:
    """Write one workbook until ``rows`` is exhausted or the sheet is full; return the row count.

    Output goes to a hidden temporary file that is renamed once it is complete.
    """
    filesystem, path = open_filesystem(location)
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.draft"
    row_count = 0
    bytes_written = 0
    filesystem.create_dir(folder)
    with (
        filesystem.open_output_stream(temp_path, compression=None) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package,
    ):
        for part_name, xml in _FIXED_PARTS.items():
            package.writestr(part_name, xml)
        with io.BufferedWriter(package.open(_SHEET_PATH, "w"), 1 << 18) as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
            sheet.write(header.replace(_ROW_PLACEHOLDER.encode(), b"1"))
            for row_count, row in enumerate(rows, start=1):
                bytes_written += sheet.write(
                    row.replace(_ROW_PLACEHOLDER.encode(), b"%d" % (row_count + 1))
                )
                if row_count == max_rows or bytes_written > _MAX_SHEET_BYTES:
                    break
            sheet.write(b"</sheetData></worksheet>")
    filesystem.move(temp_path, path)
    return row_count


def read_sheet(source: BinaryIO, width: int) -> Iterator[pa.Array]:
    """Yield batches of data rows from a workbook written by :func:`write_sheet`.

    The XML layout is known, so one regex extracts the cells, many times faster than an XML parser.
    """
    with zipfile.ZipFile(source) as package, package.open(_SHEET_PATH) as sheet:
        remainder, header_cells = b"", width
        while block := sheet.read(_BLOCK_BYTES):
            rows, _, remainder = (remainder + block).rpartition(b"</row>")
            if matches := _CELL_PATTERN.findall(rows):
                raw_values, header_cells = (
                    pa.array(matches, pa.string())[header_cells:],
                    0,
                )
                values = pc.if_else(
                    pc.equal(raw_values, ""),
                    None,
                    pc.utf8_slice_codeunits(raw_values, 1),
                )
                values = _replace_matches(
                    values, "&|_x", partial(_ESCAPE_PATTERN.sub, _unescape)
                )
                yield pa.ListArray.from_arrays(range(0, len(values) + 1, width), values)


def _render_cells(column: pa.Array, kind: int | None, cell_prefix: str) -> pa.Array:
    """Render a column as cell XML, dictionary-encoding it to render each distinct value once."""
    encoded = column.dictionary_encode(null_encoding="encode")
    join = pc.binary_join_element_wise
    values = encoded.dictionary
    text_tag = pc.if_else(
        pc.match_substring_regex(values, r"^\s|\s$"), '<t xml:space="preserve">', "<t>"
    )
    escaped = _replace_matches(
        values,
        r"[&<>\x00-\x1f\x{fffe}\x{ffff}]|_x",
        partial(_UNSAFE_CHAR_PATTERN.sub, _escape),
    )
    cells = join(
        f'{cell_prefix} t="inlineStr"><is>', text_tag, escaped, "</t></is></c>", ""
    )
    if kind is not TEXT:
        is_number = pc.match_substring_regex(values, r"^-?[0-9.]+(E[-+]?[0-9]+)?$")
        numeric_cells = join(f'{cell_prefix} s="{kind}"><v>', values, "</v></c>", "")
        cells = pc.if_else(is_number, numeric_cells, cells)
    return cells.fill_null(f"{cell_prefix}/>").take(encoded.indices)


def _replace_matches(
    values: pa.Array, pattern: str, transform: Callable[[str], str]
) -> pa.Array:
    """Apply a Python function only to the values that match ``pattern``, typically few."""
    mask = pc.match_substring_regex(values, pattern).fill_null(False)
    if not mask.true_count:
        return values
    replacements = pa.array(
        map(transform, values.filter(mask).to_pylist()), pa.string()
    )
    return pc.replace_with_mask(values, mask, replacements)


def _escape(found: re.Match) -> str:
    return _ENTITIES.get(found[0]) or f"_x{ord(found[0]):04X}_"


def _unescape(found: re.Match) -> str:
    return chr(int(found[1], 16)) if found[1] else html.unescape(found[0])


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        65 + index % 26
    )
