"""Schema inference and schema evolution for JSON data."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from daybook.functions.columns import as_column

_JSON_NAME = "json_name"
_NESTED_TYPES = (StructType, ArrayType)


def schema_from_variant(variant_schema: str | None) -> StructType:
    """Convert the result of ``schema_of_variant_agg`` to a Parquet-compatible schema.

    All-null fields are omitted, fractional types become doubles, and mixed types become strings.
    """
    if variant_schema in (None, "VOID"):
        return StructType()
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return _to_storable_struct(DataType.fromDDL(ddl))


def json_name(field: StructField) -> str:
    """Return a stored column's field name in the source JSON."""
    return field.metadata.get(_JSON_NAME, field.name)


def with_json_names(data_type: DataType) -> DataType:
    """Return the type with every field recursively renamed to its source JSON name."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(json_name(f), with_json_names(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_json_names(data_type.elementType))
    return data_type


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map column names to types, for comparisons that ignore column order and nullability."""
    return {field.name: field.dataType.simpleString() for field in schema}


def widen_type(existing: DataType | None, incoming: DataType) -> DataType:
    """Return the narrowest common type. Numeric conflicts widen to double, all others to string."""
    if isinstance(incoming, NullType) and existing is not None:
        return existing
    if isinstance(existing, NullType):
        existing = None
    if isinstance(incoming, StructType) and isinstance(existing, StructType | None):
        return _widen_fields(existing or StructType(), incoming)
    if isinstance(incoming, ArrayType) and isinstance(existing, ArrayType | None):
        return ArrayType(
            widen_type(existing and existing.elementType, incoming.elementType)
        )
    if existing is None or existing == incoming:
        return incoming
    if isinstance(existing, NumericType) and isinstance(incoming, NumericType):
        return DoubleType()
    return StringType()


def is_inferable(data_type: DataType) -> bool:
    """Check whether a type can be inferred from JSON. Others, such as timestamp, must be declared."""
    return data_type.simpleString() in ("void", _storable(data_type).simpleString())


def is_additive_change(existing: DataType, widened: DataType) -> bool:
    """Check whether files written as ``existing`` can be read as ``widened`` without conversion."""
    if isinstance(existing, StructType) and isinstance(widened, StructType):
        return all(
            is_additive_change(f.dataType, widened[f.name].dataType) for f in existing
        )
    if isinstance(existing, ArrayType) and isinstance(widened, ArrayType):
        return is_additive_change(existing.elementType, widened.elementType)
    return existing == widened


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns and failed casts become null."""
    source_fields = {json_name(field): field for field in df.schema}
    return df.select(
        *[
            _cast_field(source_fields.get(json_name(field)), field.dataType).alias(
                field.name
            )
            for field in schema
        ]
    )


def _to_storable_struct(struct: StructType) -> StructType:
    fields = [field for field in struct if not isinstance(field.dataType, NullType)]
    return StructType(
        [StructField(field.name, _storable(field.dataType)) for field in fields]
    )


def _storable(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return _to_storable_struct(data_type) or StringType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_storable(data_type.elementType))
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, LongType | BooleanType) else StringType()


def _widen_fields(existing: StructType, incoming: StructType) -> StructType:
    fields = {json_name(field): field for field in existing}
    # Process lowercase names first so they stay unsuffixed when names differ only by case.
    for field in sorted(incoming, key=lambda f: json_name(f) != json_name(f).lower()):
        name = json_name(field)
        if existing_field := fields.get(name):
            data_type = widen_type(existing_field.dataType, field.dataType)
            fields[name] = StructField(
                existing_field.name, data_type, metadata=existing_field.metadata
            )
        else:
            used_names = {other.name.lower() for other in fields.values()}
            fields[name] = _make_unique_field(
                name, widen_type(None, field.dataType), used_names
            )
    return StructType(list(fields.values()))


def _make_unique_field(
    name: str, data_type: DataType, used_names: set[str]
) -> StructField:
    """Suffix colliding field names, since JSON distinguishes ``Status`` from ``status`` but Spark does not."""
    column_name = name
    while not column_name or column_name.lower() in used_names:
        column_name += "_"
    return StructField(
        column_name,
        data_type,
        metadata={} if column_name == name else {_JSON_NAME: name},
    )


def _cast_field(field: StructField | None, target_type: DataType) -> Column:
    if field is None:
        return F.lit(None).cast(target_type)
    value = as_column(field.name)
    if field.dataType.simpleString() == target_type.simpleString():
        return value
    if isinstance(field.dataType, _NESTED_TYPES):
        value = F.to_json(value)
    if isinstance(target_type, _NESTED_TYPES):
        value = F.try_parse_json(value.cast("string"))
    return value.try_cast(target_type)
