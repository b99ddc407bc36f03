"""Infer the schema of every CSV file in a folder in a single pass."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.functions.names import clean_name_expr
from vigilake.functions.sqltext import exprs
from vigilake.functions.text import full_match
from vigilake.functions.times import parse_utc_timestamp
from vigilake.sources.landed import read_cells
from vigilake.sources.landing import list_landed_files

_INTEGER_PATTERN = r"-?\d{1,18}"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.\d+)?"


def describe_csv_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per CSV column with its cleaned name, name collision flag and inferred type.

    The type is the narrowest of ``empty``, ``integer``, ``number``, ``timestamp`` and ``string``
    that fits every non-empty cell. Malformed rows are ignored.
    """
    name_collision_expr = "size(array_remove(keys, keys[place])) < size(keys) - 1"
    cells_df = (
        read_cells(spark, folder, ["csv"])
        .where("kind != 'malformed'")
        .selectExpr(
            "*", "posexplode_outer(if(kind = 'header', names, cells)) AS (place, text)"
        )
        .selectExpr(
            "stored_name",
            "place",
            f"if(kind = 'header', struct(text, {name_collision_expr} AS clashes), NULL) AS title",
            "if(kind = 'row' AND text != '', text, NULL) AS cell",
        )
    )
    column_stats_df = cells_df.groupBy("stored_name", "place").agg(
        *exprs(
            "get(collect_list(title), 0) AS title",
            "count(cell) AS filled_cells",
            f"count_if({full_match('cell', _INTEGER_PATTERN)}) AS integers",
            f"count_if({full_match('cell', _NUMBER_PATTERN)}) AS numbers",
            f"count({parse_utc_timestamp('cell')}) AS times",
        )
    )
    # Exclude unreadable files, which have a row with a null column position.
    is_readable_expr = (
        "every(place IS NOT NULL) OVER (PARTITION BY stored_name) AS whole"
    )
    column_stats_df = column_stats_df.selectExpr("*", is_readable_expr).where("whole")
    return column_stats_df.join(
        list_landed_files(spark, folder), "stored_name"
    ).selectExpr(
        "file_id",
        "file_name",
        "place + 1 AS column_no",
        "title.text AS raw_name",
        f"{clean_name_expr('title.text')} AS clean_name",
        "title.clashes",
        "filled_cells",
        """CASE filled_cells WHEN 0 THEN 'empty'
                             WHEN integers THEN 'integer'
                             WHEN numbers THEN 'number'
                             WHEN times THEN 'timestamp'
                             ELSE 'string' END AS inferred_type""",
    )
