"""Read a landing folder of Avro, Delta and XLS exports through their Spark connectors.

A distributed pass reads each Avro file's schema and checks for truncated blocks. Spark then reads
all files with the same columns, regardless of order and case, in a single scan.
"""

import json
import os
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.errors import ColumnNameCollisionError, MissingConnectorError
from vigilake.functions.sqltext import literal, literals, quote
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.keyed import conform_to_schema
from vigilake.operators.layout import estimate_task_count
from vigilake.operators.normalize import normalize_export
from vigilake.schemas import LOG_LINE, TEXT, struct
from vigilake.sources.landing import STORED_NAME_EXPR, list_landed_files
from vigilake.sources.readers import CONNECTORS, scan_connector
from vigilake.sources.task_files import CorruptFileError, open_in_task
from vigilake.sources.typed_cells import cast_to_schema
from vigilake.storage import files
from vigilake.storage.scratch import materialize

_FILE_LOG_LINE_SCHEMA = struct(
    stored_name=TEXT, **{column.name: column.dataType for column in LOG_LINE}
)
_AVRO_MAGIC = b"Obj\x01"
_SYNC_BYTES = 16

# Maps Avro primitive and logical types to Spark SQL types.
_AVRO_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
    "enum": "string",
    "date": "date",
    "timestamp-millis": "timestamp",
    "timestamp-micros": "timestamp",
    "local-timestamp-millis": "timestamp_ntz",
    "local-timestamp-micros": "timestamp_ntz",
}


def read_connector_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read each export's log lines, along with its ``file_id``, ``file_name`` and ``status``.

    The status is ``ok``, ``unsupported``, ``no_reader`` if the connector is not installed, or
    ``unreadable``. An export that is not ``ok`` produces one row with null log columns.
    :func:`~vigilake.sources.readers.scan_connector` reports which package a format requires.
    """
    folder = files.qualify_path(spark, folder)

    @F.arrow_udf("string")
    def infer_avro_layouts(names: pa.Array) -> pa.Array:
        layouts = (
            name and _infer_avro_layout(f"{folder}/{name}")
            for name in names.to_pylist()
        )
        return pa.array(layouts, pa.string())

    num_tasks = estimate_task_count(spark, files.size(spark, folder))
    listing_df = materialize(
        list_landed_files(spark, folder, with_folders=True)
        .repartition(num_tasks, "stored_name")
        .withColumn(
            "layout",
            infer_avro_layouts(F.expr("if(extension = 'avro', stored_name, NULL)")),
        )
    )
    readable_df = listing_df.where(
        "layout IS NOT NULL OR extension IN ('delta', 'xls')"
    )
    file_groups_df = readable_df.groupBy("extension", "layout").agg(
        F.collect_list("stored_name")
    )

    scans = [spark.createDataFrame([], _FILE_LOG_LINE_SCHEMA).limit(0)]
    missing_connectors = [""]
    corrupt_files = [""]
    for extension, layout, names in file_groups_df.collect():
        paths = [files.verbatim(f"{folder}/{name}") for name in names]
        if extension == "avro":
            scans.append(_read_avro_lines(spark, paths, json.loads(layout)))
            continue
        for name, path in zip(names, paths):
            try:
                lines_df = normalize_export(scan_connector(spark, path, extension))
                scans.append(
                    _to_log_lines(
                        lines_df.selectExpr("*", f"{literal(name)} AS stored_name")
                    )
                )
            except MissingConnectorError:
                missing_connectors.append(extension)
                break
            except (PySparkException, Py4JJavaError, ColumnNameCollisionError):
                corrupt_files.append(name)

    status_expr = f"""CASE
        WHEN (extension IN ({literals(CONNECTORS)})) IS NOT TRUE THEN 'unsupported'
        WHEN extension IN ({literals(missing_connectors)}) THEN 'no_reader'
        WHEN extension = 'avro' AND layout IS NULL THEN 'unreadable'
        WHEN stored_name IN ({literals(corrupt_files)}) THEN 'unreadable'
        ELSE 'ok' END AS status"""
    exports_df = listing_df.selectExpr(
        "stored_name", "file_id", "file_name", status_expr
    )
    lines_df = skew_safe_join(
        reduce(DataFrame.union, scans), exports_df, ["stored_name"]
    )
    result_df = exports_df.where("status != 'ok'").unionByName(
        lines_df, allowMissingColumns=True
    )
    return result_df.drop("stored_name")


def _to_log_lines(df: DataFrame) -> DataFrame:
    return conform_to_schema(
        cast_to_schema(df, LOG_LINE), _FILE_LOG_LINE_SCHEMA, fill_missing=True
    )


def _read_avro_lines(spark: SparkSession, paths: list[str], layout: dict) -> DataFrame:
    # If there are no log columns, read a placeholder field to preserve the row count.
    schema = (
        ", ".join(f"{quote(name)} {dtype}" for name, dtype in layout["columns"])
        or "`-` string"
    )
    options = {
        "positionalFieldMatching": layout["by_position"],
        "datetimeRebaseMode": "CORRECTED",
    }
    df = scan_connector(spark, paths, "avro", schema=schema, **options)
    return _to_log_lines(df.selectExpr("*", STORED_NAME_EXPR))


def _infer_avro_layout(path: str) -> str | None:
    """Return an Avro file's read schema and matching mode as JSON, or None if it is unreadable.

    Fields are matched by name, or by position if a log column is duplicated (the first is used).
    """
    try:
        with open_in_task(path) as file:
            fields = json.loads(_read_validated_header(file)[b"avro.schema"])["fields"]
            columns = [
                (field["name"].lower(), _to_spark_type(field["type"]))
                for field in fields
            ]
    except CorruptFileError:
        return None
    names = [name for name, _ in columns]
    if by_position := any(names.count(name) > 1 for name in LOG_LINE.names):
        columns = [
            (n if names.index(n) == i else str(i), t)
            for i, (n, t) in enumerate(columns)
        ]
    else:
        columns = sorted(
            (name, dtype) for name, dtype in columns if dtype and name in LOG_LINE.names
        )
    layout = {"columns": columns, "by_position": by_position}
    return json.dumps(layout) if all(dtype for _, dtype in columns) else None


def _to_spark_type(avro_type: str | dict | list) -> str | None:
    if isinstance(avro_type, list):
        non_null_types = [branch for branch in avro_type if branch != "null"]
        return _to_spark_type(non_null_types[0]) if len(non_null_types) == 1 else None
    if isinstance(avro_type, str):
        return _AVRO_TYPES.get(avro_type)
    if avro_type.get("logicalType") == "decimal":
        return f"decimal({avro_type['precision']:d}, {avro_type.get('scale', 0):d})"
    return _AVRO_TYPES.get(avro_type.get("logicalType")) or _to_spark_type(
        avro_type["type"]
    )


def _read_validated_header(file: BinaryIO) -> dict[bytes, bytes]:
    """Read an Avro container's metadata and verify that every block ends with the sync marker."""
    if file.read(len(_AVRO_MAGIC)) != _AVRO_MAGIC:
        raise ValueError("not an Avro container")
    metadata = {}
    while count := _read_long(file):
        if count < 0:
            _read_long(file)
        keys_and_values = [file.read(_read_long(file)) for _ in range(2 * abs(count))]
        metadata.update(zip(keys_and_values[::2], keys_and_values[1::2]))
    sync_marker = block_marker = file.read(_SYNC_BYTES)
    while block_marker == sync_marker and file.peek(1):
        _read_long(file)
        file.seek(abs(_read_long(file)), os.SEEK_CUR)
        block_marker = file.read(_SYNC_BYTES)
    if block_marker != sync_marker or len(sync_marker) < _SYNC_BYTES:
        raise EOFError("the header or a block is cut off")
    return metadata


def _read_long(file: BinaryIO) -> int:
    """Read an Avro long, encoded as a zigzag varint."""
    value = shift = 0
    while (byte := ord(file.read(1))) >= 128:
        value = value | byte - 128 << shift
        shift = shift + 7
    value |= byte << shift
    return value >> 1 ^ -(value & 1)
