"""Data profiling with exact column statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs, literals, quote


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the number of rows as ``row_count``."""
    return df.selectExpr("count(*) AS row_count")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count, top value frequency and string lengths.

    Columns are unpivoted so that they share one scan and one shuffle. Each data type gets its own
    value column, which avoids casting numbers and timestamps to strings.
    """
    distinct_types = dict.fromkeys(["string", *(sql_type for _, sql_type in df.dtypes)])
    value_cols = {
        sql_type: f"slot_{index}" for index, sql_type in enumerate(distinct_types)
    }
    string_col = value_cols["string"]

    def build_struct(index: int, name: str, col_type: str) -> str:
        values = ", ".join(
            f"{quote(name) if sql_type == col_type else f'CAST(NULL AS {sql_type})'} AS {value_col}"
            for sql_type, value_col in value_cols.items()
        )
        return (
            f"struct({index} AS column_no, {quote(name)} IS NULL AS is_null, {values})"
        )

    structs = ", ".join(
        build_struct(index, *column) for index, column in enumerate(df.dtypes)
    )
    statistics = (
        df.selectExpr(f"inline(array({structs}))")
        .groupBy("column_no", "is_null", *value_cols.values())
        .agg(F.expr("count(*) AS copies"))
        .groupBy("column_no")
        .agg(
            *exprs(
                "sum(copies) AS total",
                "sum(copies) FILTER (WHERE is_null) AS nulls",
                "count_if(NOT is_null) AS different",
                "max(copies) FILTER (WHERE NOT is_null) AS commonest",
                f"sum(copies) FILTER (WHERE {string_col} = '') AS empty",
                f"min(length({string_col})) AS min_length",
                f"max(length({string_col})) AS max_length",
            )
        )
    )
    names, sql_types = zip(*df.dtypes)
    columns_df = df.sparkSession.sql(
        f"SELECT posexplode(array({literals(names)})) AS (column_no, column_name)"
    )
    is_string = f"array({literals(sql_types)})[column_no] = 'string'"
    return columns_df.join(statistics, "column_no", "left").selectExpr(
        "column_name",
        "coalesce(total, 0) AS total_rows",
        "coalesce(nulls, 0) AS null_rows",
        "coalesce(different, 0) AS distinct_values",
        "coalesce(commonest, 0) AS top_value_rows",
        f"if({is_string}, coalesce(empty, 0), NULL) AS empty_rows",
        "min_length",
        "max_length",
    )
