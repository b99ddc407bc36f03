"""Validate and parse a landing folder. A bad file never affects other files or fails the job."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilake.functions.sqltext import exprs, literals
from vigilake.operators.layout import estimate_task_count
from vigilake.schemas import LOG_LINE
from vigilake.sources.cells import (
    FILE_ORDER_COLUMNS,
    distribute_files,
    decode_file_cells,
    read_file_lines,
    list_file_paths,
    parse_json_cells,
)
from vigilake.sources.landing import list_landed_files
from vigilake.sources.readers import CONNECTORS
from vigilake.sources.typed_cells import select_typed, get_timestamp_columns
from vigilake.storage import files
from vigilake.storage.scratch import materialize

TABULAR_EXTENSIONS = ("csv", "json", "jsonl", "xml", "xlsx", "parquet", "orc")


class ParsedFiles(NamedTuple):
    """The result of parsing a landing folder in one pass. The join key is ``stored_name``.

    Attributes:
        files: The file listing with ``status``, ``good_rows``, ``malformed_rows``, ``header``
            (cleaned and lowercased, null for headerless formats) and ``clashes``.
        rows: Typed rows with ``FILE_ORDER_COLUMNS``, and any cells outside the schema in
            ``extras``. Only rows from files whose status is ``ok`` are valid.
        malformed: The ``raw`` text of each malformed row.
    """

    files: DataFrame
    rows: DataFrame
    malformed: DataFrame


def read_cells(
    spark: SparkSession,
    folder: str,
    extensions: Sequence[str] = TABULAR_EXTENSIONS,
    schema: StructType = LOG_LINE,
    where: str = "true",
    part_bytes: int = 128 << 20,
) -> DataFrame:
    """Read rows of string cells from the files whose ``_metadata`` satisfies ``where``.

    ``part_bytes`` is the Parquet and ORC split size. It does not affect the rows or their order.
    """
    path = files.verbatim(folder)

    def filter_requested(*formats: str) -> list[str]:
        return [extension for extension in formats if extension in extensions]

    # By default Spark would start a task for every 32 files, no matter how small they are.
    num_tasks = estimate_task_count(spark, files.size(spark, folder))
    scans = []
    if formats := filter_requested("json", "jsonl"):
        scans.append(
            parse_json_cells(read_file_lines(spark, path, formats, where)).coalesce(
                num_tasks
            )
        )
    if formats := filter_requested("csv", "xml", "xlsx", "parquet", "orc"):
        paths_df = distribute_files(
            list_file_paths(spark, path, formats, where), num_tasks, part_bytes
        )
        scans.append(decode_file_cells(paths_df, get_timestamp_columns(schema)))
    return reduce(DataFrame.unionByName, scans)


def parse_files(
    listing_df: DataFrame, cells_df: DataFrame, schema: StructType = LOG_LINE
) -> ParsedFiles:
    """Cast cells to ``schema`` and materialize them so validation and loading share one parse."""
    known_columns_sql = literals(name.lower() for name in schema.names)
    extras_expr = f"""transform(array_except(keys, array({known_columns_sql})), key -> struct(
                     key AS name,
                     nullif(get(cells, int(array_position(keys, key)) - 1), '') AS cell))"""
    passthrough_exprs = [
        "stored_name",
        "kind",
        *FILE_ORDER_COLUMNS,
        "raw",
        f"{extras_expr} AS extras",
    ]
    parsed_df = materialize(
        select_typed(
            cells_df,
            schema,
            [*passthrough_exprs, "if(kind = 'header', keys, NULL) AS keys"],
        )
    )
    return ParsedFiles(
        files=_with_status(listing_df, parsed_df),
        rows=parsed_df.where("kind = 'row'").drop("kind", "raw", "keys"),
        malformed=parsed_df.where("kind = 'malformed'").select("stored_name", "raw"),
    )


def get_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's format, read status, and valid and malformed row counts.

    ``status`` is ``ok``, ``unreadable``, ``unsupported``, or ``no_reader`` for formats that
    require a connector.
    """
    text_lines_df = (
        read_file_lines(spark, files.verbatim(folder), ["txt"])
        .where("line != ''")
        .selectExpr(
            "stored_name", "if(is_valid_utf8(line), 'row', 'unreadable') AS kind"
        )
    )
    cells_df = read_cells(spark, folder).unionByName(
        text_lines_df, allowMissingColumns=True
    )
    return _with_status(list_landed_files(spark, folder), cells_df).selectExpr(
        "file_id", "file_name", "extension", "status", "good_rows", "malformed_rows"
    )


def _with_status(listing_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    file_stats_df = cells_df.groupBy("stored_name").agg(
        *exprs(
            "any(kind = 'unreadable') AS damaged",
            "count_if(kind = 'row') AS good",
            "count_if(kind = 'malformed') AS malformed",
            "get(collect_list(keys) FILTER (WHERE kind = 'header'), 0) AS header",
        )
    )
    status_expr = f"""CASE
        WHEN extension IN ({literals(CONNECTORS)}) THEN 'no_reader'
        WHEN (extension IN ({literals(TABULAR_EXTENSIONS)}, 'txt')) IS NOT TRUE THEN 'unsupported'
        WHEN damaged OR bytes = 0 AND extension NOT IN ('json', 'jsonl', 'txt') THEN 'unreadable'
        ELSE 'ok' END"""
    return (
        listing_df.join(file_stats_df, "stored_name", "left")
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "* EXCEPT (damaged, good, malformed)",
            "if(status = 'ok', coalesce(good, 0), NULL) AS good_rows",
            "if(status = 'ok', coalesce(malformed, 0), NULL) AS malformed_rows",
            "(size(array_distinct(header)) < size(header)) IS TRUE AS clashes",
        )
    )
