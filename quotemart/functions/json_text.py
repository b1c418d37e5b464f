"""Strict JSON parsing of response bodies, and column name sanitization for their fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    from_json,
    get,
    least,
    lit,
    map_keys,
    map_values,
    nullif,
    regexp_replace,
    replace,
    reverse,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

FIELDS = MapType(StringType(), StringType())

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_JSON_BEFORE_FLOAT = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+'
# Two Unicode noncharacters, which are reserved for internal use and not expected in input text.
_NUMBER_MARKER = "﷐﷯"


def protect_numbers(text: Column) -> Column:
    """Wrap unquoted JSON floats in marker-delimited strings. Invalid JSON stays invalid.

    Spark's parser would otherwise convert them to doubles and lose precision.
    ``restore_numbers`` reverses this.
    """
    float_pattern = rf"\G({_JSON_BEFORE_FLOAT})({_NUMBER})(?=\s*[,}}\]])"
    protected = regexp_replace(
        text, float_pattern, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    return when(text.rlike(rf"^{_JSON_BEFORE_FLOAT}[\d-]"), protected).otherwise(text)


def restore_numbers(value: Column) -> Column:
    """Strip the ``protect_numbers`` markers from a parsed value, restoring the original numbers."""
    for marker in (f'"{_NUMBER_MARKER}', f'{_NUMBER_MARKER}"', _NUMBER_MARKER):
        value = replace(value, lit(marker))
    return value


def parse_object(text: Column) -> Column:
    """Parse exactly one JSON object into a map, preserving key order. Return null otherwise.

    Non-string values are returned as JSON text, and duplicate keys are all kept.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text
    is parsed as the first element of an array, followed by a sentinel holding the text's hash.
    The sentinel is the second element only if there is no trailing content.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":"'), checksum, lit('"}]'))
    validated = F.filter(
        array(from_json(wrapped, ArrayType(FIELDS), _STANDARD_JSON)),
        lambda elements: get(elements, 1)["seal"] == checksum,
    )
    return get(get(validated, 0), 0)


def parse_nested_objects(text: Column, key: str) -> Column:
    """Parse field ``key`` of a JSON object as a map of objects, or null on a schema mismatch."""
    schema = StructType([StructField(key, MapType(StringType(), FIELDS))])
    return from_json(text, schema, _STANDARD_JSON)[key]


def get_last_value(fields: Column, *keys: str) -> Column:
    """Return the value of the last field matching any key, with numbers restored, or null."""
    reversed_keys = reverse(map_keys(fields))
    positions = [nullif(array_position(reversed_keys, key), lit(0)) for key in keys]
    position_from_end = least(*positions) if len(positions) > 1 else positions[0]
    return restore_numbers(
        try_element_at(map_values(fields), -position_from_end.cast("int"))
    )


def column_name(field_name: Column) -> Column:
    """Sanitize a field name into a valid column name, or return null if the result is empty.

    ``1. open`` becomes ``open``, ``Market Cap`` becomes ``Market_Cap`` and ``52WeekHigh``
    becomes ``_52WeekHigh``.
    """
    stripped = regexp_replace(field_name, r"(?U)^\s*(?:\d+\.\s*)?|\s+\z", "")
    sanitized = regexp_replace(stripped, r"[^A-Za-z0-9_]|^(?=[0-9])", "_")
    return nullif(sanitized, lit(""))
