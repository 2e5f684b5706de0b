"""Data quality reports on the text lines of raw drops."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.datasets import Dataset
from daybook.functions.columns import total
from daybook.functions.json_values import json_type
from daybook.functions.times import parse_timestamp
from daybook.operators.lines import (
    BLANK,
    VALID,
    MALFORMED,
    NO_DATE,
    REFUSED_DROP,
    WRONG_DATE,
    is_kept,
    classify_line,
    parse_entries,
    parse_fields,
)
from daybook.sources.literals import create_string_df


def rejected_lines(
    lines: DataFrame, dataset: Dataset, rejected_days: Collection[str] = ()
) -> DataFrame:
    """Return the lines a load rejects, with the rejection reason. Blank lines are omitted."""
    is_valid_in_rejected_drop = is_kept() & F.col("folder_date").isin(*rejected_days)
    return (
        parse_fields(lines)
        .select(
            F.lit(dataset.name).alias("dataset"),
            "folder_date",
            "file_name",
            "line_text",
            F.when(is_valid_in_rejected_drop, REFUSED_DROP)
            .otherwise(classify_line())
            .alias("reason"),
        )
        .filter(~F.col("reason").isin(VALID, BLANK))
    )


def quality_checks(
    lines: DataFrame, dataset: Dataset, expected_days: Collection[str] = ()
) -> DataFrame:
    """Run five checks per drop in one pass, returning each observed value and pass/fail result.

    ``not_empty`` counts valid lines and passes above 0. The others pass at 0: ``required_columns``
    (required columns that are always null), ``malformed_lines``, ``wrong_date`` (records with a
    wrong or missing date) and ``repeated_keys``. Every day in ``expected_days`` is checked, even if
    it has no lines.
    """
    columns = ("folder_date", "line_text")
    placeholders = create_string_df(
        lines.sparkSession, [(day, "") for day in expected_days], *columns
    )
    record = F.col("record")
    line_status = F.col("fate")
    key = F.struct(*[record[name] for name in dataset.keys])
    not_null_checks = {
        f"seen_{i}": record[name].isNotNull() for i, name in enumerate(dataset.required)
    }
    per_key = (
        parse_fields(
            lines.select(*columns).union(placeholders), *dataset.keys, *dataset.required
        )
        .withColumn("fate", classify_line())
        .groupBy("folder_date", "fate", F.when(line_status == VALID, key))
        .agg(
            F.count("*").alias("lines"),
            *[F.bool_or(check).alias(c) for c, check in not_null_checks.items()],
        )
    )
    metrics = {
        "not_empty": total(F.when(line_status == VALID, F.col("lines"))),
        "required_columns": sum(
            ((~F.bool_or(c)).cast("long") for c in not_null_checks), F.lit(0)
        ),
        "malformed_lines": total(F.when(line_status == MALFORMED, F.col("lines"))),
        "wrong_date": total(
            F.when(line_status.isin(NO_DATE, WRONG_DATE), F.col("lines"))
        ),
        "repeated_keys": F.count_if((line_status == VALID) & (F.col("lines") > 1)),
    }
    passed = (F.col("observed") > 0) == (F.col("check_name") == "not_empty")
    return (
        per_key.groupBy("folder_date")
        .agg(*[value.alias(name) for name, value in metrics.items()])
        .unpivot("folder_date", list(metrics), "check_name", "observed")
        .select(F.lit(dataset.name).alias("dataset"), "*", passed.alias("passed"))
    )


def schema_drift(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each drop's lines by top-level field and JSON type, with the pair's first-seen date."""
    first_seen = F.min("folder_date").over(
        Window.partitionBy("field_name", "json_type")
    )

    def describe_field(entry: Column) -> Column:
        return F.struct(
            entry.key.alias("field_name"), json_type(entry.value).alias("json_type")
        )

    fields = F.transform(F.map_entries("record"), describe_field)
    return (
        parse_entries(lines)
        .select("folder_date", F.inline_outer(F.array_distinct(fields)))
        .filter(F.isnotnull("json_type"))
        .groupBy("folder_date", "field_name", "json_type")
        .agg(F.count("*").alias("line_count"))
        .select(
            F.lit(dataset.name).alias("dataset"), "*", first_seen.alias("first_seen")
        )
    )


def order_times(lines: DataFrame) -> DataFrame:
    """Parse each raw order line's timestamps and count the non-null values that fail to parse."""
    ts_fields = ("order_ts", "updated_ts")
    record = F.col("record")
    parse_failures = [
        (record[name].isNotNull() & F.isnull(name)).cast("int") for name in ts_fields
    ]
    return (
        parse_fields(lines, *ts_fields)
        .filter(record.isNotNull())
        .withColumns({name: parse_timestamp(record[name]) for name in ts_fields})
        .select(
            "line_id",
            *ts_fields,
            F.coalesce("updated_ts", "order_ts").alias("version_ts"),
            sum(parse_failures).alias("unreadable"),
        )
    )
