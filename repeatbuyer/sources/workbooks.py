"""Reading the first sheet of an ``.xlsx`` workbook, inside a task.

A sheet holds at most 1,048,576 rows, so one workbook is never too much for one task.
"""

import posixpath
import string
import sys
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import IO
from xml.etree import ElementTree
from zipfile import ZipFile

from pyspark import cloudpickle

# This code travels with its tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKBOOK_SUFFIX = ".xlsx"

# Day zero of the two calendars in which spreadsheets count dates.
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)


def read_sheet_rows(file: IO[bytes], date_column: str) -> Iterator[list[str | None]]:
    """The rows that hold anything, header first, as the text that a CSV export would show.

    Spreadsheets store dates as numbers; those under the header ``date_column`` are written out.
    """
    with ZipFile(file) as book:
        sheet, epoch = _find_first_sheet(book)
        shared_texts = [
            _extract_text(item)
            for item in _iter_elements(book, "xl/sharedStrings.xml", "si")
        ]
        header = {}
        for row in _iter_elements(book, sheet, "row"):
            cells = _parse_cells(row, shared_texts)
            header = header or cells
            if cells:
                yield [
                    _format_cell(
                        cells.get(column),
                        epoch if header.get(column) == date_column else None,
                    )
                    for column in range(1, max(cells) + 1)
                ]


def _find_first_sheet(book: ZipFile) -> tuple[str, datetime]:
    """The part that holds the first sheet, and the day from which its dates are counted."""
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    sheet = {
        key.rpartition("}")[2]: value
        for key, value in workbook.find(".//{*}sheet").items()
    }
    target = {link.get("Id"): link.get("Target") for link in links}[sheet["id"]]
    from_1904 = any(part.get("date1904") in ("1", "true") for part in workbook)
    return posixpath.join("xl", target).lstrip("/"), (
        _EPOCH_1904 if from_1904 else _EPOCH_1900
    )


def _iter_elements(book: ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements of one kind in a part, each of which is dropped once it has been used."""
    if part in book.namelist():
        with book.open(part) as xml:
            for _, element in ElementTree.iterparse(xml):
                if element.tag.rpartition("}")[2] == tag:
                    yield element
                    element.clear()


def _parse_cells(
    row: ElementTree.Element, shared_texts: list[str]
) -> dict[int, str | float]:
    """The filled cells of a row by column number, from 1."""
    cells, column = {}, 0
    for cell in row.iterfind("{*}c"):
        letters = reversed(cell.get("r", "").rstrip(string.digits))
        stated = sum(
            (ord(letter) - ord("A") + 1) * 26**i for i, letter in enumerate(letters)
        )
        column = stated or column + 1
        kind = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if kind == "inlineStr":
            cells[column] = "".join(map(_extract_text, cell))
        elif value and kind == "s":
            cells[column] = shared_texts[int(value)]
        elif value:
            cells[column] = float(value) if kind == "n" else value
    return cells


def _extract_text(item: ElementTree.Element) -> str:
    """A plain text, or the runs of a formatted one joined."""
    return "".join(
        run.text or "" for run in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))
    )


def _format_cell(value: str | float | None, epoch: datetime | None) -> str | None:
    if not isinstance(value, float):
        return value
    if epoch and 0 <= value < (datetime.max - epoch).days:
        return str(epoch + timedelta(seconds=round(value * 86_400)))
    return str(int(value) if value.is_integer() else value)
