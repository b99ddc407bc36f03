"""Stream landed CSV, XML, spreadsheet, Parquet and ORC files inside tasks, one file at a time.

Spark's readers require a single schema per scan and fail on the first corrupt file. Landed files
vary in schema and may be corrupt, so each is opened separately, using the same code path at any
size, and only parsed into string cells here. Spark expressions handle names, types and time zones.
Corruption may be detected after some of a file's rows are emitted; those rows must be discarded.
"""

import csv
import io
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import BinaryIO
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
from pyarrow import compute, orc, parquet

from vigilake.sources.task_files import CorruptFileError, open_in_task
from vigilake.sources.workbook import local_name, read_first_sheet

# ((kind, column names), (row number, cell values, raw text if malformed))
Row = tuple[tuple[str, list[str]], tuple[int, list[str | None] | None, str | None]]
Chunk = tuple[str, list[str] | None, pa.Array]

_ROW_TYPE = pa.struct(
    [("row_no", pa.int64()), ("cells", pa.list_(pa.string())), ("raw", pa.string())]
)
CHUNK_SCHEMA = pa.schema(
    [
        ("stored_name", pa.string()),
        ("block_start", pa.int64()),
        ("kind", pa.string()),
        ("names", pa.list_(pa.string())),
        ("rows", pa.list_(_ROW_TYPE)),
    ]
)
XML_ROW_TAG = "Record"
_ROWS_PER_CHUNK = 4096
_BYTES_PER_BATCH = 4 << 20


def decode_files(
    is_time_column: Callable[[str], bool], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode each listed file or file ``part`` into Arrow batches of header and row chunks."""
    chunks, batch_bytes = [], 0
    for file_info in (
        file_info for batch in batches for file_info in batch.to_pylist()
    ):
        for chunk in _read_file_chunks(file_info, is_time_column):
            chunks.append((file_info["stored_name"], file_info["part"], *chunk))
            if (batch_bytes := batch_bytes + chunk[2].nbytes) >= _BYTES_PER_BATCH:
                yield _to_record_batch(chunks)
                chunks, batch_bytes = [], 0
    if chunks:
        yield _to_record_batch(chunks)


def _to_record_batch(chunks: list[tuple]) -> pa.RecordBatch:
    *metadata_columns, row_arrays = zip(*chunks)
    offsets = np.cumsum([0, *map(len, row_arrays)], dtype=np.int32)
    row_lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(row_arrays))
    return pa.record_batch(
        [*map(list, metadata_columns), row_lists], schema=CHUNK_SCHEMA
    )


def _read_file_chunks(
    file_info: dict, is_time_column: Callable[[str], bool]
) -> Iterator[Chunk]:
    extension = file_info["extension"]
    try:
        with open_in_task(file_info["path"]) as file:
            if extension == "csv":
                yield from _chunk_rows(_read_csv_rows(file))
            elif extension == "xml":
                yield from _chunk_rows(_read_xml_rows(file))
            elif extension == "xlsx":
                yield from _chunk_rows(_read_sheet_rows(file, is_time_column))
            else:
                yield from _read_columnar_chunks(
                    file, extension, file_info["part"], file_info["parts"]
                )
    except CorruptFileError:
        yield "unreadable", None, pa.array([], _ROW_TYPE)


def _chunk_rows(rows: Iterable[Row]) -> Iterator[Chunk]:
    for (kind, names), group in groupby(rows, lambda row: row[0]):
        while chunk := [row for _, row in islice(group, _ROWS_PER_CHUNK)]:
            yield kind, names, pa.array(chunk, _ROW_TYPE)


def _read_csv_rows(file: BinaryIO) -> Iterator[Row]:
    """Yield CSV rows, raising on invalid UTF-8, a missing header or an unterminated quote."""
    record_lines: list[str | None] = []

    def iter_lines() -> Iterator[str]:
        for line in io.TextIOWrapper(file, "utf-8-sig", newline=""):
            record_lines.append(line)
            yield line
        record_lines.append(None)

    csv.field_size_limit(2**31 - 1)
    names, row_no = None, 0
    for cells in csv.reader(iter_lines()):
        if record_lines[-1] is None:
            raise EOFError("the file ends inside quotes")
        if cells and names is None:
            yield ("header", names := cells), (0, None, None)
        elif cells and len(cells) == len(names):
            yield ("row", names), (row_no, cells, None)
        elif cells:
            yield ("malformed", names), (
                row_no,
                cells,
                "".join(record_lines).rstrip("\r\n"),
            )
        row_no += bool(cells)
        record_lines.clear()
    if names is None:
        raise EOFError("the file has no header")


def _read_xml_rows(file: BinaryIO) -> Iterator[Row]:
    row_no, ancestors = 0, []
    for event, element in ElementTree.iterparse(file, ["start", "end"]):
        if event == "start":
            ancestors.append(element)
        elif local_name(ancestors.pop()) == XML_ROW_TAG:
            row_no += 1
            cells = ["".join(cell.itertext()) for cell in element]
            yield ("row", [local_name(cell) for cell in element]), (row_no, cells, None)
            if ancestors:
                ancestors[-1].remove(element)


def _read_sheet_rows(
    file: BinaryIO, is_time_column: Callable[[str], bool]
) -> Iterator[Row]:
    names, rows = read_first_sheet(file.read(), is_time_column)
    yield ("header", names), (0, None, None)
    yield from ((("row", names), (row_no, cells, None)) for row_no, cells in rows)


def _read_columnar_chunks(
    file: BinaryIO, extension: str, part: int, num_parts: int
) -> Iterator[Chunk]:
    """Read one of ``num_parts`` even splits of the stripes or row groups; part 0 emits the header.

    Casting and transposing are vectorized, so cells are not converted to Python objects.
    """

    def get_split_range(num_groups: int) -> range:
        return range(
            num_groups * part // num_parts, num_groups * (part + 1) // num_parts
        )

    if extension == "orc":
        reader = orc.ORCFile(file)
        names, batches = reader.schema.names, map(
            reader.read_stripe, get_split_range(reader.nstripes)
        )
    else:
        reader = parquet.ParquetFile(file)
        names = reader.schema_arrow.names
        batches = reader.iter_batches(
            row_groups=get_split_range(reader.num_row_groups), use_threads=False
        )
    if part == 0:
        yield "header", names, pa.array([], _ROW_TYPE)
    rows_read, num_columns = 0, len(names)
    for batch in (
        b
        for source_batch in batches
        for b in pa.table(source_batch).to_batches(_ROWS_PER_CHUNK)
    ):
        num_rows = batch.num_rows
        row_major_indices = (
            np.arange(num_columns * num_rows).reshape(num_columns, num_rows).T.ravel()
        )
        cells = pa.concat_arrays(
            [_column_to_string(column) for column in batch.columns]
        ).take(row_major_indices)
        cell_lists = pa.ListArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32) * num_columns, cells
        )
        fields = [
            pa.array(rows_read + 1 + np.arange(num_rows)),
            cell_lists,
            pa.nulls(num_rows, pa.string()),
        ]
        yield "row", names, pa.StructArray.from_arrays(fields, fields=list(_ROW_TYPE))
        rows_read += num_rows


def _column_to_string(column: pa.Array) -> pa.Array:
    """Cast a column to string, falling back to Python for nested values and non-UTF-8 bytes."""
    if pa.types.is_timestamp(column.type):
        timestamps = column.cast(pa.timestamp("us"), safe=False).cast(pa.string())
        return compute.binary_join_element_wise(
            timestamps, "Z" if column.type.tz else "", ""
        )
    if pa.types.is_floating(column.type):
        # Writers such as pandas store integers as floats when a column has nulls.
        column = column.cast(pa.float64())
        in_safe_range = compute.less_equal(compute.abs(column), 2.0**53)
        is_integer = compute.and_(
            in_safe_range, compute.equal(column, compute.floor(column))
        )
        integers = column.cast(pa.int64(), safe=False).cast(pa.string())
        return compute.if_else(is_integer, integers, column.cast(pa.string()))
    try:
        return column.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array(map(_value_to_string, column.to_pylist()), pa.string())


def _value_to_string(value: object) -> str | None:
    if isinstance(value, bytes):
        return value.decode(errors="replace")
    return None if value is None else str(value)
