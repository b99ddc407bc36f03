"""Schema-driven conversion of DataFrame columns to JSON-compatible values."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from vigilake.functions.sqltext import literal, quote
from vigilake.functions.times import instant_to_utc, format_iso_timestamp

_JSON_NATIVE_TYPES = (StringType, BooleanType, NumericType, NullType)


def serialize_rows(df: DataFrame) -> DataFrame:
    """Convert every column to a JSON-compatible type.

    Dates and timestamps become ISO-8601 strings in UTC, decimals become doubles, and binary values
    become UTF-8 strings, or null if invalid. Structs and maps become JSON strings that retain null
    fields. Arrays remain arrays, and non-finite floats become null. The same rules apply to nested
    values, and any other type is cast to string.
    """
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    output_exprs = []
    for column in renamed_df.schema:
        expr = _serialize_value(column.name, column.dataType, 0)
        if isinstance(column.dataType, (StructType, MapType)):
            expr = f"to_json({expr}, map('ignoreNullFields', 'false'))"
        output_exprs.append(f"{expr} AS {column.name}")
    return renamed_df.selectExpr(*output_exprs).toDF(*df.columns)


def _serialize_value(expr: str, data_type: DataType, depth: int) -> str:
    key, item = f"key{depth}", f"item{depth}"
    match data_type:
        case TimestampNTZType():
            return format_iso_timestamp(expr)
        case TimestampType():
            return format_iso_timestamp(instant_to_utc(expr))
        case DecimalType():
            return f"double({expr})"
        case FloatType() | DoubleType():
            return f"if(abs({expr}) < double('inf'), {expr}, NULL)"
        case BinaryType():
            return f"try_validate_utf8(string({expr}))"
        case ArrayType(elementType=element_type):
            return f"transform({expr}, {item} -> {_serialize_value(item, element_type, depth + 1)})"
        case MapType(keyType=key_type, valueType=value_type):
            string_key = f"string({_serialize_value(key, key_type, depth + 1)})"
            string_keyed_map = (
                f"transform_keys({expr}, ({key}, {item}) -> {string_key})"
            )
            serialized_item = _serialize_value(item, value_type, depth + 1)
            return f"transform_values({string_keyed_map}, ({key}, {item}) -> {serialized_item})"
        case StructType(fields=fields):
            field_exprs = ", ".join(
                f"{literal(f.name)}, {_serialize_value(f'{expr}.{quote(f.name)}', f.dataType, depth)}"
                for f in fields
            )
            return f"if({expr} IS NULL, NULL, named_struct({field_exprs}))"
    return expr if isinstance(data_type, _JSON_NATIVE_TYPES) else f"string({expr})"
