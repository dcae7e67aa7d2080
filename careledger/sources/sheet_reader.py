"""Executor-side reader that streams the cells of a workbook's first sheet as strings."""

from __future__ import annotations

import datetime as dt
import functools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree

# Exceptions raised when reading a file that is truncated, encrypted or not a workbook.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Built-in OOXML number formats that display a date or a time.
_BUILT_IN_FORMATS = {
    **dict.fromkeys(("14", "15", "16", "17", "22"), "d"),
    **dict.fromkeys(("18", "19", "20", "21", "45", "47"), "h"),
    "46": "[h]",
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\\.|\[(?![hms]+\])[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def read_first_sheet(source: BinaryIO) -> Iterator[list[str | None]]:
    """Yield each row's cells by position, with None for an omitted cell.

    Date cells become ``dd/MM/yyyy`` and time cells ``HH:mm:ss``. Other numbers are returned as
    stored, as are date-styled values that are not valid dates. One block of rows is held in
    memory at a time.
    """
    with zipfile.ZipFile(source) as package:
        workbook_part = _read_relationships(package, "")["officeDocument"]
        workbook = ElementTree.fromstring(package.read(workbook_part))
        rels = _read_relationships(package, workbook_part)
        namespace = workbook.tag.removesuffix("workbook")
        value_tag = namespace + "v"
        inline_tag = namespace + "is"
        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (sheet_part,) = [
            rels[rel_id] for name, rel_id in sheet.items() if name.endswith("}id")
        ]
        shared_strings, date_formats, column_index = (
            [],
            {},
            functools.cache(_column_index),
        )
        if "sharedStrings" in rels:
            shared_strings = [
                _extract_text(item)
                for item in _iter_children(package, rels["sharedStrings"], "*")
            ]
        if "styles" in rels:
            date_formats = _parse_date_formats(
                ElementTree.fromstring(package.read(rels["styles"]))
            )
        uses_1904_epoch = any(
            pr.get("date1904") in ("1", "true")
            for pr in workbook.findall("{*}workbookPr")
        )

        for row in _iter_children(package, sheet_part, "*/{*}sheetData"):
            cells: list[str | None] = []
            for cell in row.findall(namespace + "c"):
                cell_type = cell.get("t", "n")
                if cell_type == "inlineStr":
                    value = (
                        None
                        if (item := cell.find(inline_tag)) is None
                        else _extract_text(item)
                    )
                elif value := cell.findtext(value_tag):
                    if cell_type == "s":
                        value = shared_strings[int(value)]
                    elif cell_type in ("n", "d"):
                        style = date_formats.get(cell.get("s", "0"))
                        value = _format_cell_value(
                            value, cell_type == "d", style, uses_1904_epoch
                        )
                letters = cell.get("r", "").rstrip("0123456789")
                if not letters or (index := column_index(letters)) == len(cells):
                    cells.append(value)
                else:
                    cells += [None] * (index + 1 - len(cells))
                    cells[index] = value
            yield cells


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    rels_xml = package.read(posixpath.join(directory, "_rels", name + ".rels"))
    targets = {}
    for rel in (element.attrib for element in ElementTree.fromstring(rels_xml)):
        target = posixpath.normpath(posixpath.join(directory, rel["Target"])).lstrip(
            "/"
        )
        targets[rel["Id"]] = targets[posixpath.basename(rel["Type"])] = target
    return targets


def _iter_children(
    package: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Parse a part incrementally, yielding and then discarding an element's completed children."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(part) as stream:
        while chunk := stream.read(1 << 16):
            parser.feed(chunk)
            if (parent := document.find(parent_path)) is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(parent_path)[0]


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic hints."""
    if len(item) == 1 and len(item[0]) == 0:
        text = item[0].text or ""
    else:
        text = "".join(
            run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )
    return (
        _ESCAPED_CHARACTER.sub(lambda m: chr(int(m[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters[:3]:
        index = index * 26 + ord(letter) - 64
    return index - 1


def _format_cell_value(
    value: str, is_iso: bool, style: str | None, uses_1904_epoch: bool
) -> str:
    """Format a serial or ISO value as a date or time by its style, or else return it as stored."""
    try:
        if is_iso:
            return _format_iso_datetime(value, style)
        return (
            _format_serial_datetime(float(value), style, uses_1904_epoch)
            if style
            else value
        )
    except (OverflowError, ValueError):
        return value


def _format_iso_datetime(value: str, style: str | None) -> str:
    if ":" in value[:4]:
        return _format_iso_datetime(f"1900-01-01T{value.lstrip('T')}", "clock")
    timestamp = dt.datetime.fromisoformat(value)
    if style in ("clock", "elapsed"):
        return f"{timestamp + dt.timedelta(seconds=0.5):%H:%M:%S}"
    return _format_day_first(timestamp)


def _format_serial_datetime(serial: float, style: str, uses_1904_epoch: bool) -> str:
    if style == "date":
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = (
            dt.date(1904, 1, 1)
            if uses_1904_epoch
            else dt.date(1899, 12, 30 + (0 < serial < 60))
        )
        return _format_day_first(epoch + dt.timedelta(days=serial // 1))
    minutes, seconds = divmod(int(serial * 86400 + 0.5), 60)
    hours = minutes // 60 if style == "elapsed" else minutes // 60 % 24
    return f"{hours:02}:{minutes % 60:02}:{seconds:02}"


def _format_day_first(date: dt.date) -> str:
    return f"{date.day:02}/{date.month:02}/{date.year:04}"


def _parse_date_formats(styles: ElementTree.Element) -> dict[str, str]:
    """Map the index of each date or time cell style to ``date``, ``clock`` or ``elapsed``."""
    format_codes = _BUILT_IN_FORMATS | {
        item.get("numFmtId"): _FORMAT_LITERALS.sub(
            "", item.get("formatCode", "").lower()
        )
        for item in styles.findall("{*}numFmts/{*}numFmt")
    }
    date_formats = {}
    for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf")):
        code = format_codes.get(style.get("numFmtId"), "")
        if "d" in code or "y" in code:
            date_formats[str(index)] = "date"
        elif "h" in code or "s" in code:
            date_formats[str(index)] = "elapsed" if "[" in code else "clock"
    return date_formats
