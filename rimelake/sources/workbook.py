"""Parse the first sheet of .xlsx files on the executors using only the standard library."""

from __future__ import annotations

import io
import math
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial, reduce
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from rimelake.functions.dates import SPREADSHEET_EPOCH
from rimelake.sources.files import map_files

_SHEET_SCHEMA = """reason string, header array<string>,
    rows array<struct<sheet_row: int, texts: array<string>, numbers: array<double>>>"""

_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Cell = tuple[str | None, float | None]
_BLANK_CELL: Cell = (None, None)


def read_sheets(files_df: DataFrame, header_row: int) -> DataFrame:
    """Replace each workbook's `content` with the `header` of its first sheet and the data `rows` below it.

    Each row lists its cell values in header order: all of them in `texts`, and numeric ones also in `numbers`.
    Columns without a header are dropped. For an unreadable workbook, only the error `reason` is populated.
    """
    return map_files(
        files_df, partial(_read_sheet, header_row=header_row), _SHEET_SCHEMA
    )


def _read_sheet(content: bytes, header_row: int) -> dict:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = dict(_rows(archive))
    except _WORKBOOK_READ_ERRORS as error:
        return {"reason": f"{type(error).__name__}: {error}"}
    header = {
        column: text
        for column, (text, _) in sorted(rows.get(header_row, {}).items())
        if text
    }
    data_rows = (
        (row_number, cells)
        for row_number, cells in rows.items()
        if header and row_number > header_row
    )
    return {
        "header": list(header.values()),
        "rows": [
            (row_number, *zip(*(cells.get(column, _BLANK_CELL) for column in header)))
            for row_number, cells in data_rows
        ],
    }


def _rows(archive: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield (row number, cells by column number). A missing row or column number defaults to the previous plus one."""

    def read_xml_part(name: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            archive.read(posixpath.normpath(posixpath.join("/xl", name))[1:])
        )

    first_sheet = read_xml_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]
    relationship_id = [
        value for name, value in first_sheet.items() if name.endswith("}id")
    ][0]
    targets_by_id = {
        entry.get("Id"): entry.attrib["Target"]
        for entry in read_xml_part("_rels/workbook.xml.rels")
    }
    sheet = read_xml_part(targets_by_id[relationship_id])
    namespace = sheet.tag.removesuffix("worksheet")
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [
            _parse_rich_text(item, namespace)
            for item in read_xml_part("sharedStrings.xml")
        ]
        if has_shared_strings
        else []
    )

    row_number = 0
    for row in sheet.iter(f"{namespace}row"):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = {}
        for cell in row.findall(f"{namespace}c"):
            column_letters = cell.get("r", "").rstrip("0123456789")
            column = (
                reduce(
                    lambda acc, letter: acc * 26 + ord(letter) - 64, column_letters, 0
                )
                or column + 1
            )
            cells[column] = _parse_cell(cell, shared_strings, namespace)
        yield row_number, cells


def _parse_cell(
    cell: ElementTree.Element, shared_strings: list[str], namespace: str
) -> Cell:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return "".join(_parse_rich_text(item, namespace) for item in cell) or None, None
    if not raw_value:
        return _BLANK_CELL
    if cell_type == "s":
        return shared_strings[int(raw_value)] or None, None
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE", None
    if cell_type == "d":
        return raw_value, (
            datetime.fromisoformat(raw_value).replace(tzinfo=None) - SPREADSHEET_EPOCH
        ) / timedelta(days=1)
    if cell_type != "n" or not math.isfinite(number := float(raw_value)):
        return raw_value, None
    return str(int(number) if number.is_integer() else number), number


def _parse_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Extract a string item's text, stored either directly or in formatted runs. Phonetic hints are ignored."""
    return "".join(
        element.findtext(f"{namespace}t", "")
        for element in (item, *item.findall(f"{namespace}r"))
    )
