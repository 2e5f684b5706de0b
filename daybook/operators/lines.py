"""Parse the text lines of a file drop into typed rows.

Input rows have ``folder_date`` and ``line_text`` columns. A line is valid (*kept*) if it is one
complete JSON object whose ``ingest_date`` matches its folder date. Field names are case-sensitive,
and the last value is used when an object has duplicate keys.

Column expressions are cached because a day-by-day load would otherwise spend more time building
them than reading a small drop.
"""

from collections.abc import Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from daybook.functions.columns import quoted
from daybook.functions.json_values import (
    parse_enveloped,
    raw_type,
    unwrap_single_object,
    cast_raw_value,
)
from daybook.operators.schemas import json_name, widen_type, with_json_names

VALID = "kept"
BLANK = "blank"
MALFORMED = "malformed"
NO_DATE = "no_date"
WRONG_DATE = "wrong_date"
REFUSED_DROP = "refused_drop"

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_fields(lines: DataFrame, *field_names: str) -> DataFrame:
    """Add ``stated_date`` and ``record``, a struct of the given fields as strings.

    The record is null unless the line is one complete JSON object.
    """
    fields = [
        StructField(name, StringType())
        for name in dict.fromkeys([*field_names, "ingest_date"])
    ]
    return _parse_struct(lines, StructType(fields))


def parse_entries(lines: DataFrame) -> DataFrame:
    """Add ``record``, a map of top-level field names to variants, including duplicate keys."""
    return _parse(lines, MapType(StringType(), VariantType()))


def parse_objects(lines: DataFrame) -> DataFrame:
    """Return the lines that are JSON objects, with ``stated_date`` and a variant ``record``."""
    parsed = _parse(lines, VariantType()).filter(F.isnotnull("record"))
    return parsed.withColumn(
        "stated_date", F.try_variant_get("record", "$.ingest_date", "string")
    )


@cache
def is_kept() -> Column:
    """Check whether a parsed line's ``stated_date`` matches its ``folder_date``."""
    return F.col("stated_date").eqNullSafe(F.col("folder_date"))


def classify_line() -> Column:
    """Return a parsed line's status: valid, blank (ignored), or a rejection reason."""
    return (
        F.when(is_kept(), VALID)
        .when(F.col("line_text").rlike(r"\A[ \t]*\z"), BLANK)
        .when(F.isnull("record"), MALFORMED)
        .when(F.isnull("stated_date"), NO_DATE)
        .otherwise(WRONG_DATE)
    )


def kept_rows(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse valid lines into ``schema``. Unparseable values become null and the row is retained."""
    return (
        _parse_struct(lines, _raw_schema(schema))
        .filter(is_kept())
        .select(*_cast_record_fields(schema))
    )


def parse_object_rows(lines: DataFrame, schema: StructType) -> DataFrame:
    """Like ``kept_rows``, but include every JSON object regardless of its date."""
    parsed = _parse_struct(lines, _raw_schema(schema))
    return parsed.filter(F.isnotnull("record")).select(*_cast_record_fields(schema))


def parse_repaired_rows(
    lines: DataFrame, schema: StructType, renames: Mapping[str, str]
) -> DataFrame:
    """Like ``parse_object_rows``, but apply the repairs described in ``parse_repaired``."""
    return _parse_with_repairs(lines, _raw_schema(schema), renames).select(
        *_cast_record_fields(schema)
    )


def parse_repaired(
    lines: DataFrame, field_names: Collection[str], renames: Mapping[str, str]
) -> DataFrame:
    """Return the lines that are JSON objects, with the given fields as strings in ``record``.

    The record's ``ingest_date`` is set to the folder date. A null or missing field falls back to
    the source field that ``renames`` maps to it.
    """
    fields = [
        StructField(name, StringType())
        for name in dict.fromkeys([*field_names, "ingest_date"])
    ]
    return _parse_with_repairs(lines, StructType(fields), renames)


def _parse_with_repairs(
    lines: DataFrame, raw_schema: StructType, renames: Mapping[str, str]
) -> DataFrame:
    renames = {
        source: target
        for source, target in renames.items()
        if target in raw_schema.names
    }
    alias_schema = StructType(
        [
            StructField(source, raw_schema[target].dataType)
            for source, target in renames.items()
        ]
    )
    merged_schema = widen_type(raw_schema, alias_schema)
    record = F.col("record").withField("ingest_date", F.col("folder_date"))
    for field in merged_schema:
        if target := renames.get(json_name(field)):
            record = record.withField(
                quoted(target), F.coalesce(record[target], record[field.name])
            )
    return (
        _parse_struct(lines, merged_schema)
        .filter(F.isnotnull("record"))
        .withColumn("record", record)
    )


def _raw_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(f.name, raw_type(f.dataType), True, f.metadata) for f in schema]
    )


def _parse_struct(lines: DataFrame, schema: StructType) -> DataFrame:
    parsed = _parse(lines, with_json_names(schema))
    if with_json_names(schema) != schema:
        parsed = parsed.withColumn("record", F.col("record").cast(schema))
    return parsed.withColumn("stated_date", F.col("record.ingest_date"))


def _parse(lines: DataFrame, record_type: DataType) -> DataFrame:
    # Objects with duplicate keys can only be parsed as variants when this setting is enabled.
    lines.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return lines.withColumn("record", _parse_json_once(record_type)).withColumn(
        "record", _unwrap_record()
    )


@cache
def _parse_json_once(record_type: DataType) -> Column:
    """Parse inside a generator, which blocks predicate pushdown so each line is parsed only once."""
    return F.explode(F.array(parse_enveloped(F.col("line_text"), record_type)))


@cache
def _unwrap_record() -> Column:
    return unwrap_single_object(F.col("record"))


@cache
def _cast_record_fields(schema: StructType) -> tuple[Column, ...]:
    def cast_field(field: StructField) -> Column:
        json_type = with_json_names(field.dataType)
        value = cast_raw_value(F.col("record")[field.name], json_type)
        return value if json_type == field.dataType else value.cast(field.dataType)

    return tuple(cast_field(field).alias(field.name) for field in schema)
