"""Tests for JSON Lines parsing. The malformed lines are synthetic."""

from pyspark.sql.types import StructType

from daybook import ITEMS, ORDERS
from daybook.operators.lines import kept_rows, classify_line, parse_fields
from daybook.reports.drops import schema_drift
from tests.comparing import get_physical_plan
from tests.rows import DAY_1, count_rows_by, create_df, records

INGEST_DATE_FIELD = f'"ingest_date":"{DAY_1}"'
VALID_LINE = f"{{{INGEST_DATE_FIELD}}}"


def lines(spark, json_lines):
    return create_df(
        spark,
        "folder_date string, line_text string",
        [(DAY_1, text) for text in json_lines],
    )


def parse_field_values(spark, schema, field_name, values):
    json_lines = [f'{{"{field_name}":{value},{INGEST_DATE_FIELD}}}' for value in values]
    return dict(
        zip(
            values,
            [
                row[field_name]
                for row in records(kept_rows(lines(spark, json_lines), schema))
            ],
        )
    )


def test_classify_line_assigns_expected_status(spark):
    lines_by_status = {
        "kept": [
            VALID_LINE,
            f" \t{VALID_LINE} ",
            VALID_LINE.replace("_", "\\u005f"),
            f'{{"a":1,"a":2,{INGEST_DATE_FIELD}}}',
            f'{{"a":[["]]"]],{INGEST_DATE_FIELD}}}',
        ],
        "blank": ["", " \t "],
        "no_date": [
            "{}",
            '{"ingest_date":null}',
            VALID_LINE.upper(),
            f'{{"inner":{VALID_LINE}}}',
        ],
        "wrong_date": [
            VALID_LINE.replace("16", "17"),
            VALID_LINE.replace("16", "16 "),
            '{"ingest_date":1}',
        ],
        "malformed": [
            VALID_LINE[:-1],
            f"{VALID_LINE} trailing",
            f"{VALID_LINE}{VALID_LINE}",
            f"{VALID_LINE},{VALID_LINE}",
            f"{VALID_LINE}}}",
            f"{VALID_LINE}]]}}",
            f"{VALID_LINE}],[{VALID_LINE}",
            VALID_LINE + ']],"x":[[{}',
            '{}]],"values":[[' + VALID_LINE,
            VALID_LINE + ']],"complete":true}',
            f"[{VALID_LINE}]",
            f"{{{INGEST_DATE_FIELD},}}",
            f'{{"a":NaN,{INGEST_DATE_FIELD}}}',
            f'{{"a":01,{INGEST_DATE_FIELD}}}',
            f'{{"a":tru,{INGEST_DATE_FIELD}}}',
            f'{{"a":"\\x",{INGEST_DATE_FIELD}}}',
            f'{{{INGEST_DATE_FIELD},"inner":{{"a":1}}',
            VALID_LINE.replace('"', "'"),
            "null",
            "17",
        ],
    }
    expected = {
        (text, status): 1
        for status, json_lines in lines_by_status.items()
        for text in json_lines
    }
    parsed_df = parse_fields(lines(spark, [text for text, _ in expected]))
    assert count_rows_by(parsed_df.select("line_text", classify_line())) == expected


def test_quantity_must_be_32_bit_integer(spark):
    expected = {"3": 3, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "2.5", "3.0", '"3"', "true", "null", "[3]"]
    )
    expected['{"a":1,"a":1}'] = None
    assert parse_field_values(spark, ITEMS.schema, "qty", list(expected)) == expected


def test_price_must_be_numeric(spark):
    expected = {"3": 3.0, "0.1": 0.1, "1.5e2": 150.0, "-19.995": -19.995}
    expected |= dict.fromkeys(['"3"', '"NaN"', "true", "{}"])
    assert (
        parse_field_values(spark, ITEMS.schema, "unit_price", list(expected))
        == expected
    )


def test_string_fields_preserve_text_and_cast_numbers(spark):
    expected = {
        '" a "': " a ",
        '""': "",
        '"\\u00e9\\n"': "é\n",
        "12345": "12345",
        "null": None,
    }
    assert (
        parse_field_values(spark, ORDERS.schema, "order_id", list(expected)) == expected
    )


def test_schema_supports_nested_columns(spark):
    schema = StructType.fromDDL("tags array<string>, ingest_date string")
    expected = {'["a","b"]': ["a", "b"], "7": None}
    assert parse_field_values(spark, schema, "tags", list(expected)) == expected


def test_each_line_is_parsed_once(spark, tmp_path):
    lines(spark, [VALID_LINE]).write.parquet(str(tmp_path / "lines"))
    valid_df = kept_rows(spark.read.parquet(str(tmp_path / "lines")), ORDERS.schema)
    assert get_physical_plan(valid_df).count("from_json") == 1


def test_schema_drift_counts_each_line_once_per_field_and_type(spark):
    json_lines = [
        '{"status":"a","status":"b","status":1,"x":null}',
        '{"status":"a","to":{"n":1,"n":2}}',
    ]
    drift_df = schema_drift(lines(spark, json_lines), ORDERS)
    assert count_rows_by(drift_df, "field_name", "json_type", "line_count") == {
        ("status", "string", 2): 1,
        ("status", "number", 1): 1,
        ("to", "object", 1): 1,
    }
