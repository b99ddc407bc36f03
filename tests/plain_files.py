"""Row-by-row Python reference parsers for export files, used to validate the Spark jobs."""

import csv
import io
import json
import re
import zipfile
from datetime import datetime, timedelta, timezone
from html import unescape
from typing import NamedTuple
from xml.etree import ElementTree

from pyarrow import orc, parquet

from vigilake.schemas import LOG_LINE

NUMBER_TYPES = {"record_id": int, "processid": int, "duration_ms": float}


class Sheet(NamedTuple):
    header: list[str] | None
    rows: list[list[tuple[str, object]]]
    malformed: int = 0

    def keys(self) -> list[str]:
        return [normalize_column_name(name) for name in self.header or ()]

    def clashes(self) -> bool:
        return len(set(self.keys())) < len(self.keys())

    def typed(self, columns=LOG_LINE.names) -> list[tuple]:
        rows = (
            {normalize_column_name(name): typed(name, cell) for name, cell in row[::-1]}
            for row in self.rows
        )
        return [tuple(map(row.get, columns)) for row in rows]


def normalize_column_name(name: str) -> str:
    utc_name = name.replace("Abu Dhabi, Muscat", "UTC")
    return re.sub(r"[][()\t\n]", "", utc_name).replace(" ", "_").lower()


def read_time(text: str, hours_ahead: int = 0) -> datetime | None:
    if not re.fullmatch(r"[-\d]{10}[ T][:\d]{8}(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?", text):
        return None
    try:
        parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    tz_aware = (
        parsed
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone(timedelta(hours=hours_ahead)))
    )
    return tz_aware.astimezone(timezone.utc).replace(tzinfo=None)


def typed(column_name: str, value):
    if value in (None, ""):
        return None
    try:
        if not normalize_column_name(column_name).endswith("_utc"):
            return NUMBER_TYPES.get(normalize_column_name(column_name), str)(value)
        if isinstance(value, float):
            value = datetime(1899, 12, 30) + timedelta(
                milliseconds=round(value * 86_400_000)
            )
        return read_time(str(value), 4 if "Muscat" in column_name else 0)
    except ValueError:
        return None


def read_file(file_name: str, content: bytes) -> Sheet | None:
    """Parse a tabular file into a Sheet, or return None if it is unsupported or corrupt."""
    readers = {
        "csv": _read_csv,
        "json": _read_json,
        "jsonl": _read_json,
        "xml": _read_xml,
        "xlsx": _read_xlsx,
        "parquet": lambda data: _read_columnar(parquet.read_table(io.BytesIO(data))),
        "orc": lambda data: _read_columnar(orc.read_table(io.BytesIO(data))),
    }
    reader = readers.get(file_name.rpartition(".")[2].lower())
    try:
        return reader and reader(content)
    except (ValueError, OSError, zipfile.BadZipFile, ElementTree.ParseError):
        return None


def _read_csv(content: bytes) -> Sheet:
    header, *rows = filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )
    valid_rows = [list(zip(header, row)) for row in rows if len(row) == len(header)]
    return Sheet(header, valid_rows, len(rows) - len(valid_rows))


def _read_json(content: bytes) -> Sheet:
    rows, malformed_count = [], 0
    for line in filter(str.strip, content.decode().split("\n")):
        try:
            value = json.loads(line)
            rows += [
                list(item.items())
                for item in (value if isinstance(value, list) else [value])
            ]
        except (ValueError, AttributeError):
            malformed_count += 1
    return Sheet(None, rows, malformed_count)


def _read_xml(content: bytes) -> Sheet:
    records = ElementTree.fromstring(content)
    return Sheet(
        None, [[(cell.tag, cell.text) for cell in record] for record in records]
    )


def _read_columnar(table) -> Sheet:
    return Sheet(table.column_names, [list(row.items()) for row in table.to_pylist()])


def _read_xlsx(content: bytes) -> Sheet:
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", archive.read("xl/sharedStrings.xml").decode()
    )

    def parse_cell(attributes: str, inner_xml: str):
        text = unescape(re.sub("<.*?>", "", inner_xml))
        if 't="s"' in attributes:
            return parse_cell('t="str"', shared_strings[int(text)])
        return text if " t=" in f" {attributes}" else float(text)

    sheet_xml = archive.read("xl/worksheets/sheet1.xml").decode()
    header, *rows = (
        {
            c: parse_cell(a, v)
            for c, a, v in re.findall(r'(?s)<c r="([A-Z]+)\d+"(.*?)>(.*?)</c>', row)
        }
        for row in sheet_xml.split("<row")[1:]
    )
    return Sheet(
        list(header.values()), [[(header[c], v) for c, v in r.items()] for r in rows]
    )
