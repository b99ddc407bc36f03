"""Parse a folder of files with mixed formats and differing headers into rows of string cells.

The number of scans depends on the formats, not the file count. All formats produce these columns:

* ``stored_name``: the source file's name in the landing folder.
* ``kind``: ``header``, ``row``, ``malformed`` (a row), or ``unreadable`` (the whole file).
* ``block_start``, ``row_no``, ``item_no``: the order within the file; a line may hold many items.
* ``names``, ``keys``: the raw column names and their cleaned, lowercase equivalents.
* ``cells``: the values as strings.
* ``raw``: the original text of a malformed row.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from vigilake.functions.json_text import parse_strict
from vigilake.functions.names import clean_name, clean_name_expr, file_extension
from vigilake.functions.text import is_blank
from vigilake.operators.documents import compute_once
from vigilake.schemas import TEXT_MAP
from vigilake.sources.decoders import CHUNK_SCHEMA, decode_files
from vigilake.sources.landing import STORED_NAME_EXPR, extension_glob

FILE_ORDER_COLUMNS = ("block_start", "row_no", "item_no")
CELL_COLUMNS = (
    "stored_name",
    "kind",
    *FILE_ORDER_COLUMNS,
    "names",
    "keys",
    "cells",
    "raw",
)
COLUMN_KEYS_EXPR = f"transform(names, name -> lower({clean_name_expr('name')})) AS keys"


def list_file_paths(
    spark: SparkSession, path: str, extensions: Sequence[str], where: str = "true"
) -> DataFrame:
    """List files matching ``extensions`` and the ``_metadata`` filter ``where``; opens no files."""
    return (
        spark.read.option("pathGlobFilter", extension_glob(extensions))
        .load(path, format="binaryFile")
        .where(where)
        .selectExpr(
            STORED_NAME_EXPR,
            f"{file_extension('path')} AS extension",
            "path",
            "_metadata.file_size AS bytes",
            "0L AS part",
            "1L AS parts",
        )
    )


def distribute_files(paths_df: DataFrame, tasks: int, part_bytes: int) -> DataFrame:
    """Distribute files across tasks, splitting Parquet and ORC files at about ``part_bytes``."""
    should_split = F.expr(f"bytes > {part_bytes:d} AND extension IN ('parquet', 'orc')")
    splits_df = (
        paths_df.where(should_split)
        .withColumn("parts", F.ceil(F.col("bytes") / part_bytes))
        .withColumn("part", F.expr("explode(sequence(0L, parts - 1))"))
    )
    # Spark orders files by size, so coalescing alone would put all the largest files in one task.
    return (
        paths_df.where(~should_split)
        .coalesce(tasks)
        .unionByName(splits_df)
        .repartition(tasks)
    )


def read_file_lines(
    spark: SparkSession, path: str, extensions: Sequence[str], where: str = "true"
) -> DataFrame:
    """Read matching files as lines. Large files are split into blocks and read in parallel."""
    return (
        spark.read.option("pathGlobFilter", extension_glob(extensions))
        .text(path, lineSep="\n")
        .where(where)
        .selectExpr(
            STORED_NAME_EXPR,
            "_metadata.file_block_start + 0 AS block_start",
            "monotonically_increasing_id() AS row_no",
            "value AS line",
        )
    )


def parse_json_cells(lines_df: DataFrame) -> DataFrame:
    """Parse JSON lines into cells. Anything but an object or an array of objects is malformed."""
    array_expr = f"{parse_strict('line', ArrayType(TEXT_MAP))}[0]"
    parsed_df = compute_once(
        lines_df.where(f"NOT {is_blank('line')}"),
        "objects",
        rf"if(line RLIKE r'\A\s*\[', {array_expr}, {parse_strict('line', TEXT_MAP)})",
    )
    kind_expr = """CASE WHEN NOT is_valid_utf8(line) THEN 'unreadable'
                   WHEN forall(objects, item -> item IS NOT NULL) THEN 'row'
                   ELSE 'malformed' END"""
    # One line may hold all of a file's objects, so evaluate per-line expressions before exploding.
    return (
        compute_once(parsed_df, "kind", kind_expr)
        .selectExpr("*", "if(kind = 'malformed', line, NULL) AS raw")
        .selectExpr(
            "*",
            "posexplode(if(kind = 'row', objects, array(NULL))) AS (item_no, members)",
        )
        .selectExpr("*", "map_keys(members) AS names", "map_values(members) AS cells")
        .selectExpr("*", COLUMN_KEYS_EXPR)
        .selectExpr(*CELL_COLUMNS)
    )


def decode_file_cells(
    paths_df: DataFrame, timestamp_columns: Collection[str]
) -> DataFrame:
    """Decode CSV, XML, spreadsheet, Parquet and ORC files into rows of string cells.

    Spreadsheet numbers in ``timestamp_columns`` (cleaned, lowercase names) are serial dates.
    """
    decode = partial(
        decode_files, lambda name: clean_name(name).lower() in timestamp_columns
    )
    return (
        paths_df.mapInArrow(decode, from_arrow_schema(CHUNK_SCHEMA))
        .selectExpr("*", COLUMN_KEYS_EXPR, "0 AS item_no")
        .selectExpr("*", "inline_outer(rows)")
        .selectExpr(*CELL_COLUMNS)
    )
