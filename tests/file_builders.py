"""Build export files as in-memory bytes. All contents are synthetic test data."""

import csv
import io
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow import orc, parquet

from tests.support import timestamp_at
from vigilake.schemas import EXPORT_HEADER

HEADER = list(EXPORT_HEADER.values())


def line(record_id, message="m", time="2024-03-10 06:30:00") -> list:
    return [
        record_id,
        time,
        time,
        "gw",
        "10.0.0.1",
        "auth",
        "info",
        "p",
        1,
        2.5,
        message,
    ]


def build_csv_bytes(rows, header=HEADER, ending="\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows([header, *rows])
    return buffer.getvalue().encode()


def build_columnar_bytes(extension: str, columns: dict, **options) -> bytes:
    buffer = io.BytesIO()
    (orc if extension == "orc" else parquet).write_table(
        pa.table(columns), buffer, **options
    )
    return buffer.getvalue()


def build_sheet_xml(rows) -> str:
    """Build worksheet row XML with inline strings, omitting null cells."""

    def build_cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{n}">{"".join(build_cell_xml(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row))}</row>'
        for n, row in enumerate(rows, start=1)
    )


def build_xlsx_bytes(
    rows_xml: str, shared_strings_xml: str = "", settings_xml: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet is stored in a part other than ``sheet1``."""
    namespaces = 'xmlns="urn:sheet" xmlns:r="urn:links"'
    sheets = '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
    rels = '<L Id="a" Target="worksheets/sheet1.xml"/><L Id="b" Target="/xl/worksheets/log.xml"/>'
    sheet_data = f"<sheetData>{rows_xml}</sheetData>"
    parts = {
        "xl/workbook.xml": f"<workbook {namespaces}>{settings_xml}{sheets}</workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {namespaces}/>",
        "xl/worksheets/log.xml": f"<worksheet {namespaces}>{sheet_data}</worksheet>",
    }
    if shared_strings_xml:
        parts["xl/sharedStrings.xml"] = f"<sst {namespaces}>{shared_strings_xml}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_upload_rows(contents: dict[str, bytes]) -> list[dict]:
    """Build export file rows with ``landed_at`` increasing in input order."""
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "landed_at": timestamp_at(file_id),
            "content": content,
        }
        for file_id, (name, content) in enumerate(contents.items())
    ]
