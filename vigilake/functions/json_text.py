"""JSON parsing that enforces strict syntax but tolerates type mismatches.

Plain ``from_json`` does the opposite: it accepts trailing text after the first value, and a single
number in an array of objects nulls the entire array.
"""

import uuid

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from vigilake.functions.sqltext import literal, quote

_SENTINEL = f"seal{uuid.uuid4().hex}"
# Matches the start of a string array element that may contain encoded JSON.
_JSON_STRING_IN_ARRAY_PATTERN = r'[\[,]\s*+" *+[{\[\\]'
_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                  'columnNameOfCorruptRecord', 'fault')"""


def parse_strict(text: str, schema: DataType) -> str:
    """Parse exactly one JSON value matching the schema and return it in a one-element array.

    Any other input returns null. The input is wrapped in an envelope: truncated input leaves it
    unclosed, and trailing text either invalidates it or adds entries. The envelope starts and ends
    with a random sentinel key, so the input cannot forge it.
    """
    envelope_schema = (
        StructType()
        .add(_SENTINEL, MapType(StringType(), ArrayType(schema)))
        .add("fault", "string")
    )
    wrapped = (
        f"""concat('{{"{_SENTINEL}":{{"value":[', {text}, '],"{_SENTINEL}":[]}}}}')"""
    )
    value = f"frame.{_SENTINEL}['value']"
    is_valid = f"""frame.fault IS NULL AND map_keys(frame.{_SENTINEL}) = array('value', '{_SENTINEL}')
                AND size({value}) = 1"""
    return _let(
        "frame", _from_json(wrapped, envelope_schema), f"if({is_valid}, {value}, NULL)"
    )


def parse_permissive(text: str, schema: DataType) -> str:
    """Parse like :func:`parse_strict`, but set mistyped values to null and preserve the rest.

    Documents that match the schema are parsed once. Only the others fall back to per-array parsing.
    """
    is_json = f"{parse_strict(text, StringType())} IS NOT NULL"
    fallback = (
        f"CASE WHEN {is_json} THEN array({_parse_by_element(text, schema, 0)}) END"
    )
    return f"coalesce({parse_strict(text, schema)}, {fallback})"


def _from_json(text: str, schema: DataType) -> str:
    return f"from_json({text}, {literal(schema.json())}, {_OPTIONS})"


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _is_object_array(schema: DataType) -> bool:
    return isinstance(schema, ArrayType) and isinstance(
        schema.elementType, (StructType, MapType)
    )


def _object_arrays_as_strings(schema: DataType) -> DataType:
    if _is_object_array(schema):
        return ArrayType(StringType())
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, _object_arrays_as_strings(f.dataType)) for f in schema]
        )
    return schema


def _parse_by_element(text: str, schema: DataType, depth: int) -> str:
    """Read arrays of objects as arrays of strings, then parse each element separately.

    A string containing encoded JSON would look like an object. To distinguish them, a copy of the
    input is parsed with its escape sequences masked, which leaves such strings without quotes.
    """
    shallow_schema = _object_arrays_as_strings(schema)
    value_var = f"level{depth}"
    masked_var = f"twin{depth}"
    if shallow_schema == schema:
        return _from_json(text, schema)
    needs_masking = f"{text} RLIKE {literal(_JSON_STRING_IN_ARRAY_PATTERN)}"
    masked_value = _from_json(
        rf"if({needs_masking}, regexp_replace({text}, r'\\.', '_'), NULL)",
        shallow_schema,
    )
    parsed = _let(
        masked_var, masked_value, _parse_elements(value_var, masked_var, schema, depth)
    )
    return _let(value_var, _from_json(text, shallow_schema), parsed)


def _parse_elements(value: str, masked_value: str, schema: DataType, depth: int) -> str:
    if _object_arrays_as_strings(schema) == schema:
        return value
    if _is_object_array(schema):
        element = f"element{depth}"
        index = f"place{depth}"
        is_string = f"""contains({element}, '"') AND NOT contains(get({masked_value}, {index}), '"')"""
        text = f"if({is_string}, '0', {element})"
        parsed = _parse_by_element(text, schema.elementType, depth + 1)
        return f"transform({value}, ({element}, {index}) -> {parsed})"

    def parse_field(field: StructField) -> str:
        field_value, masked_field = (
            f"{parent}.{quote(field.name)}" for parent in (value, masked_value)
        )
        return f"{literal(field.name)}, {_parse_elements(field_value, masked_field, field.dataType, depth)}"

    return f"if({value} IS NULL, NULL, named_struct({', '.join(map(parse_field, schema))}))"
