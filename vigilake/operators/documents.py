"""Parse a column of JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from vigilake.functions.json_text import parse_permissive
from vigilake.functions.sqltext import quote
from vigilake.functions.text import is_blank


def compute_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column without letting predicate pushdown re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot do
    that to the output of a generator, so the value is produced by exploding a one-element array.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {quote(name)}")


def parse_documents(df: DataFrame, column: str, schema: DataType) -> DataFrame:
    """Parse a string or binary JSON ``column``, adding ``document`` and ``syntax_fault``.

    ``syntax_fault`` is ``no_body`` for null or blank text, ``malformed`` for anything but one
    complete JSON value, and otherwise null. Missing fields and fields of the wrong type are null.
    Supports streaming DataFrames.
    """
    text = f"CAST({quote(column)} AS string)"
    return compute_once(df, "_parsed", parse_permissive(text, schema)).selectExpr(
        "* EXCEPT (_parsed)",
        "_parsed[0] AS document",
        f"""CASE WHEN _parsed IS NULL THEN if({is_blank(text)}, 'no_body', 'malformed') END
            AS syntax_fault""",
    )
