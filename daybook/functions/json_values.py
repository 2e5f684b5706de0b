"""Strict parsing of JSON objects and their values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    NullType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from daybook.functions.times import parse_timestamp

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Maps the first three letters of the inferred Spark SQL type to the JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
}


def parse_enveloped(text: Column, record_type: DataType) -> Column:
    """Wrap JSON text in an envelope and parse it. Extract the record with ``unwrap_single_object``.

    Spark's parser ignores trailing content after the first value. Inside an array followed by a
    sentinel field, trailing content causes a second element, a syntax error or a missing sentinel.
    Input that closes and reopens the arrays would bypass this check, so it must also parse when
    nested in a third pair of brackets.
    """
    envelope_schema = (
        StructType()
        .add("values", ArrayType(ArrayType(record_type)))
        .add("complete", BooleanType())
        .add("error", StringType())
    )
    trimmed = F.btrim(text, F.lit(" \t"))
    # This check rejects most malformed lines and is far cheaper than a parser exception.
    has_braces = trimmed.startswith("{") & trimmed.endswith("}")
    nested_array_length = F.json_array_length(
        F.concat(F.lit("[[["), text, F.lit("]]]"))
    )
    is_safe_to_wrap = ~text.contains("]") | nested_array_length.isNotNull()
    wrapped = F.concat(F.lit('{"values":[['), text, F.lit(']],"complete":true}'))
    return F.from_json(
        F.when(has_braces & is_safe_to_wrap, wrapped), envelope_schema, _STRICT_JSON
    )


def unwrap_single_object(envelope: Column) -> Column:
    """Return the parsed object if the input was exactly one complete JSON object, else null."""
    values = envelope["values"]
    is_valid = envelope["error"].isNull() & envelope["complete"] & (F.size(values) == 1)
    return F.when(
        is_valid & (F.size(F.get(values, 0)) == 1), F.get(F.get(values, 0), 0)
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name (string, number, boolean, object or array), or null."""
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3))


def raw_type(declared_type: DataType) -> DataType:
    """Return the intermediate type for parsing a field, so a bad value cannot fail the whole line.

    This is string, or variant when the value's original JSON representation matters.
    """
    return (
        StringType()
        if isinstance(declared_type, StringType | TimestampType)
        else VariantType()
    )


def cast_raw_value(raw_value: Column, declared_type: DataType) -> Column:
    """Cast a value parsed as ``raw_type`` to its declared type, returning null if it is invalid.

    Numeric casts are strict: ``"3"`` is not a number, and ``2.5`` is not an integer.
    """
    if isinstance(declared_type, StringType):
        return raw_value
    if isinstance(declared_type, TimestampType):
        return parse_timestamp(raw_value)
    if isinstance(declared_type, NullType):
        return F.lit(None)
    typed_value = raw_value.try_cast(declared_type)
    if isinstance(declared_type, IntegralType):
        return F.when(F.schema_of_variant(raw_value) == "BIGINT", typed_value)
    if isinstance(declared_type, FractionalType):
        return F.when(json_type(raw_value) == "number", typed_value)
    return typed_value
