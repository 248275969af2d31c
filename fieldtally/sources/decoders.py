"""Decoders that parse a file's bytes into rows of strings on executors.

This module and `legacy` are serialized to executors by value, so it must not import anything else from this package.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree

from fieldtally.sources.legacy import Rows, read_sav, read_xls

_END_OF_TEXT = (
    "\ud800"  # Sentinel: a lone surrogate cannot be decoded from valid UTF-8.
)
_MAX_SHEET_ROWS = 2**20
_BUILT_IN_DATE_FORMATS = {str(number) for number in (*range(14, 23), 45, 46, 47)}


def decode(content: bytes, extension: str) -> dict:
    """Return a file's `header` and its `rows` padded to the header length, or an `error` if it is unreadable."""
    try:
        header, *rows = _DECODERS[extension](content) or [[]]
    except MemoryError:
        raise
    except (
        Exception
    ):  # A corrupt file can raise many kinds of error, and must not fail the other files.
        return {"error": "unreadable"}
    if any(len(row) > len(header) for row in rows):
        return {"error": "unreadable"}
    return {
        "header": header,
        "rows": [row + [""] * (len(header) - len(row)) for row in rows],
    }


def _decode_delimited(content: bytes, delimiter: str) -> Rows:
    text = f"{content.decode('utf-8-sig')}\n{_END_OF_TEXT}"
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    rows = [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if row
    ]
    if rows.pop() != [_END_OF_TEXT]:
        raise ValueError("a quote is never closed")
    return rows


def _decode_xlsx(content: bytes) -> Rows:
    """Decode the first sheet of an XLSX file. Elements are matched by local name, as namespaces vary by producer."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        sheet_id = next(
            value
            for name, value in workbook.find(".//{*}sheet").items()
            if name.endswith("}id")
        )
        target = next(
            rel.get("Target") for rel in relationships if rel.get("Id") == sheet_id
        )
        sheet = ElementTree.fromstring(
            archive.read(posixpath.normpath(posixpath.join("/xl", target)).lstrip("/"))
        )
        shared_strings = [
            _parse_rich_text(item)
            for item in _read_optional_part(archive, "xl/sharedStrings.xml")
        ]
        date_styles = _find_date_styles(_read_optional_part(archive, "xl/styles.xml"))
    uses_1904_epoch = any(
        options.get("date1904") in ("1", "true")
        for options in workbook.iterfind("{*}workbookPr")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    rows = []
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        if (row_number := int(row.get("r", 0))) > _MAX_SHEET_ROWS:
            raise ValueError(f"no sheet has a row {row_number}")
        rows += [[]] * (row_number - 1 - len(rows))
        values: list[str] = []
        for cell in row.iterfind("{*}c"):
            values += [""] * (_parse_column_number(cell.get("r", "")) - 1 - len(values))
            values.append(
                _format_cell(
                    cell,
                    shared_strings,
                    epoch if cell.get("s") in date_styles else None,
                )
            )
        rows.append(values)
    return _normalize_sheet_rows(rows)


def _normalize_sheet_rows(sheet: Rows) -> Rows:
    """Truncate rows to the header width and drop trailing blank cells and rows.

    Blank rows between other rows are preserved, even if the file did not store them.
    """
    rows: Rows = []
    for values in sheet:
        values = values[: len(rows[0]) if rows else None]
        while values and not values[-1]:
            values.pop()
        rows.append(values)
    while rows and not rows[-1]:
        rows.pop()
    return rows


def _read_optional_part(archive: zipfile.ZipFile, name: str) -> ElementTree.Element:
    return ElementTree.fromstring(
        archive.read(name) if name in archive.namelist() else "<absent/>"
    )


def _parse_rich_text(item: ElementTree.Element) -> str:
    text = "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    custom_date_formats = {
        number_format.get("numFmtId")
        for number_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dmyhs]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", number_format.get("formatCode", "")),
            re.IGNORECASE,
        )
    }
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if format_id in _BUILT_IN_DATE_FORMATS | custom_date_formats
    }


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_cell(
    cell: ElementTree.Element, shared: list[str], date_epoch: datetime | None
) -> str:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.iterfind("{*}is")))
    if not value or cell_type not in ("s", "b", "n"):
        return value
    if cell_type == "s":
        return shared[int(value)]
    if cell_type == "b":
        return str(value == "1")
    number = float(value)
    if date_epoch:
        return str(date_epoch + timedelta(seconds=round(number * 86_400)))
    return (
        str(int(number))
        if number.is_integer() and not value.lstrip("-").isdigit()
        else value
    )


_DECODERS = {
    "csv": lambda content: _decode_delimited(content, ","),
    "tsv": lambda content: _decode_delimited(content, "\t"),
    "xlsx": _decode_xlsx,
    "xls": lambda content: _normalize_sheet_rows(read_xls(content)),
    "sav": read_sav,
}
