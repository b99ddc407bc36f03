"""Normalize an export's column names and convert its local timestamps to UTC."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame

from vigilake.errors import ColumnNameCollisionError
from vigilake.functions.names import LOCAL_TIME_LABELS, UTC_LABEL, clean_name
from vigilake.functions.sqltext import quote
from vigilake.functions.times import instant_to_utc, to_utc, parse_utc_timestamp


def require_distinct_names(
    names: list[str], zones: Mapping[str, str] = LOCAL_TIME_LABELS
) -> None:
    """Raise ``ColumnNameCollisionError`` if any cleaned names collide, ignoring case."""
    name_counts = Counter(clean_name(name, zones).lower() for name in names)
    collisions = [
        name for name in names if name_counts[clean_name(name, zones).lower()] > 1
    ]
    if collisions:
        raise ColumnNameCollisionError(
            f"these columns clash once cleaned: {collisions}"
        )


def clean_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores and remove brackets, tabs and line feeds."""
    require_distinct_names(df.columns, zones={})
    return df.toDF(*(clean_name(name, zones={}) for name in df.columns))


def local_times_to_utc(
    df: DataFrame, zones: Mapping[str, str] = LOCAL_TIME_LABELS
) -> DataFrame:
    """Convert each column whose name contains a ``zones`` label to UTC and relabel it ``[UTC]``.

    Columns are converted independently. Timezone-aware values are not shifted twice, and
    unparseable text becomes null.
    """

    def convert_column(name: str, sql_type: str) -> str:
        column = quote(name)
        label = next((label for label in zones if label in name), None)
        if label is None:
            return column
        if sql_type == "timestamp":
            value = instant_to_utc(column)
        elif sql_type == "timestamp_ntz":
            value = to_utc(column, zones[label])
        else:
            value = parse_utc_timestamp(f"CAST({column} AS string)", zones[label])
        return f"{value} AS {quote(name.replace(label, UTC_LABEL))}"

    return df.selectExpr(
        *(convert_column(name, sql_type) for name, sql_type in df.dtypes)
    )


def normalize_export(
    df: DataFrame, zones: Mapping[str, str] = LOCAL_TIME_LABELS
) -> DataFrame:
    """Convert local timestamps to UTC, then clean all column names. This is idempotent."""
    require_distinct_names(df.columns, zones)
    if all(clean_name(name, zones) == name for name in df.columns):
        return df
    return clean_column_names(local_times_to_utc(df, zones))
