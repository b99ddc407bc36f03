"""Cast string cells to a target schema. Empty or invalid values become null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from vigilake.functions.names import LOCAL_TIME_LABELS
from vigilake.functions.sqltext import literal, quote
from vigilake.functions.times import instant_to_utc, parse_utc_timestamp
from vigilake.schemas import TEXT, TIME


def get_timestamp_columns(schema: StructType) -> set[str]:
    """Return the lowercase names of the schema's timestamp columns."""
    return {field.name.lower() for field in schema if field.dataType == TIME}


def build_cast_expr(
    string_expr: str, data_type: DataType, timezone: str = "UTC"
) -> str:
    """Build a SQL expression that casts ``string_expr`` to ``data_type``."""
    if data_type == TIME:
        return parse_utc_timestamp(string_expr, timezone)
    if data_type == TEXT:
        return f"nullif({string_expr}, '')"
    return f"try_cast({string_expr} AS {data_type.simpleString()})"


def select_typed(
    cells_df: DataFrame, schema: StructType, passthrough: Sequence[str]
) -> DataFrame:
    """Select the ``passthrough`` expressions and typed schema columns from rows of string cells.

    Columns are matched by cleaned name, ignoring case. The first match is used for duplicates, and
    missing columns are null. Timestamps are converted to UTC using their header's time zone label.
    """
    lookup_exprs, cast_exprs = [], []
    for i, field in enumerate(schema):
        index = f"int(array_position(keys, {literal(field.name.lower())})) - 1"
        cell_col, name_col = f"_cell_{i}", f"_title_{i}"
        lookup_exprs += [
            f"get(cells, {index}) AS {cell_col}",
            f"get(names, {index}) AS {name_col}",
        ]
        expr = build_cast_expr(cell_col, field.dataType)
        if field.dataType == TIME:
            for label, timezone in LOCAL_TIME_LABELS.items():
                local_time_expr = build_cast_expr(cell_col, TIME, timezone)
                expr = f"if(contains({name_col}, {literal(label)}), {local_time_expr}, {expr})"
        cast_exprs.append(f"{expr} AS {quote(field.name)}")
    return cells_df.selectExpr("*", *lookup_exprs).selectExpr(*passthrough, *cast_exprs)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the types declared in ``schema``, leaving other columns unchanged."""
    target_types = {field.name.lower(): field.dataType for field in schema}

    def build_column_expr(name: str, sql_type: str) -> str:
        column = quote(name)
        target_type = target_types.get(name.lower())
        if target_type is None or (
            target_type != TEXT and target_type.simpleString() == sql_type
        ):
            return column
        if sql_type == "timestamp" and target_type == TIME:
            return f"{instant_to_utc(column)} AS {column}"
        return f"{build_cast_expr(f'string({column})', target_type)} AS {column}"

    return df.selectExpr(
        *(build_column_expr(name, sql_type) for name, sql_type in df.dtypes)
    )
