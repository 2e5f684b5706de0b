"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_FLOAT_DIGITS = 9
_MAX_DISPLAY_ROWS = 5


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view per ``<name>.parquet`` in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str, sql: str, **views: DataFrame) -> list[tuple]:
    """Run ``sql`` and return its rows, registering each DataFrame in ``views`` by keyword name."""
    with connect(data_dir) as connection:
        for name, df in views.items():
            connection.register(name, _strip_timezones(df.toArrow()))
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``sql``, ignoring row order."""
    with connect(data_dir) as connection:
        actual = connection.from_arrow(_strip_timezones(df.toArrow()))
        expected = connection.from_arrow(pa.table(connection.sql(sql)))
        assert _get_column_types(actual) == _get_column_types(expected)
        actual, expected = _round_floats(actual), _round_floats(expected)
        extra = actual.except_(expected).limit(_MAX_DISPLAY_ROWS).fetchall()
        missing = expected.except_(actual).limit(_MAX_DISPLAY_ROWS).fetchall()
        assert not extra and not missing, f"extra rows {extra}; missing rows {missing}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _get_column_types(relation: duckdb.DuckDBPyRelation) -> list[tuple[str, str]]:
    return list(zip(relation.columns, map(str, relation.types)))


def _round_floats(relation: duckdb.DuckDBPyRelation) -> duckdb.DuckDBPyRelation:
    """Round double columns, since their last digits depend on the order of operations."""
    expressions = [
        f'round("{name}", {_FLOAT_DIGITS})' if data_type == "DOUBLE" else f'"{name}"'
        for name, data_type in _get_column_types(relation)
    ]
    return relation.project(", ".join(expressions))
