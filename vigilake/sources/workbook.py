"""Read the first sheet of an ``.xlsx`` workbook, for which Spark has no built-in reader."""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

Cell = str | Decimal | None

# Excel serial dates use the 1900 date system unless the workbook sets date1904.
_EXCEL_EPOCH_1900 = datetime(1899, 12, 30)
_EXCEL_EPOCH_1904 = datetime(1904, 1, 1)
_MILLISECONDS_PER_DAY = 86_400_000


def read_first_sheet(
    content: bytes, is_time_column: Callable[[str], bool]
) -> tuple[list[str], list[tuple[int, list[str | None]]]]:
    """Return the header from row 1, and the row number and string values of each data row.

    Numbers in timestamp columns are treated as Excel serial dates and formatted as ISO 8601.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        rows = list(_rows(archive, _first_sheet_path(archive, workbook)))
    properties = workbook.find("{*}workbookPr")
    uses_1904_epoch = properties is not None and properties.get("date1904") in (
        "1",
        "true",
    )
    workbook_epoch = _EXCEL_EPOCH_1904 if uses_1904_epoch else _EXCEL_EPOCH_1900

    header_cells = next((cells for row_number, cells in rows if row_number == 1), {})
    header = {
        col: _cell_to_string(cell, None)
        for col, cell in sorted(header_cells.items())
        if cell
    }
    epochs = {
        col: workbook_epoch if is_time_column(name) else None
        for col, name in header.items()
    }
    return list(header.values()), [
        (
            row_number,
            [_cell_to_string(cells.get(col), epoch) for col, epoch in epochs.items()],
        )
        for row_number, cells in rows
        if row_number > 1
    ]


def local_name(element: ElementTree.Element) -> str:
    """Return an XML element's tag without its namespace."""
    return element.tag.rpartition("}")[2]


def _first_sheet_path(archive: zipfile.ZipFile, workbook: ElementTree.Element) -> str:
    sheet = workbook.find("{*}sheets/{*}sheet")
    (rel_id,) = (value for name, value in sheet.attrib.items() if name.endswith("}id"))
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = {rel.get("Id"): rel.get("Target") for rel in relationships}[rel_id]
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _iter_elements(
    archive: zipfile.ZipFile, path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if local_name(element) == tag:
                yield element
                element.clear()


def _rows(
    archive: zipfile.ZipFile, sheet_path: str
) -> Iterator[tuple[int, dict[int, Cell]]]:
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _parse_rich_text(item)
            for item in _iter_elements(archive, "xl/sharedStrings.xml", "si")
        ]
    row_number = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        row_number = int(row.get("r", row_number + 1))
        col, cells = 0, {}
        for cell in row:
            col = _column_number(cell.get("r")) if cell.get("r") else col + 1
            cells[col] = _parse_cell_value(cell, shared_strings)
        yield row_number, cells


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate all text runs and decode OOXML control character escapes."""
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return re.sub(
        r"_x(00[01][0-9A-F]|005F)_", lambda match: chr(int(match[1], 16)), text
    )


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_parse_rich_text, cell.iterfind("{*}is")))
    value = cell.findtext("{*}v")
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "true" if value == "1" else "false"
    return Decimal(value) if cell_type == "n" else value


def _cell_to_string(cell: Cell, epoch: datetime | None) -> str | None:
    if not isinstance(cell, Decimal):
        return cell
    if epoch is None:
        is_integer = cell.is_finite() and cell.adjusted() < 19 and cell == int(cell)
        return str(int(cell) if is_integer else cell)
    try:
        milliseconds = int((cell * _MILLISECONDS_PER_DAY).quantize(1, ROUND_HALF_UP))
        return (epoch + timedelta(milliseconds=milliseconds)).isoformat()
    except (ArithmeticError, ValueError):
        return None
