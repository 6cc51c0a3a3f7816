"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyboard.clock import DEFAULT_CLOCK
from tallyboard.models.staging import build_staging_model
from tallyboard.sources.tables import SourceTable
from tallyboard.storage.files import create_literal_df

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    columns = create_literal_df(spark, [], schema).columns
    serialized_rows = (
        [v.isoformat() if isinstance(v, datetime) else v for v in row] for row in rows
    )
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in serialized_rows], schema
    )


def make_raw_df(spark: SparkSession, table: SourceTable, *rows: dict) -> DataFrame:
    """Build a raw DataFrame for `table`, filling omitted columns with nulls."""
    has_extract_date = any("extract_date" in row for row in rows)
    return create_literal_df(
        spark, rows, table.change_schema if has_extract_date else table.raw_schema
    )


def make_staged_df(spark: SparkSession, table: SourceTable, *rows: dict) -> DataFrame:
    return build_staging_model(make_raw_df(spark, table, *rows), table, DEFAULT_CLOCK)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when its rows are evaluated."""
    return df.where("raise_error('broken on purpose') IS NULL")


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    columns = (
        [normalize(value) for value in column.to_pylist()] for column in table.columns
    )
    return sorted(zip(*columns), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    """Return a nulls-last sort key that compares floats last, so rounding error cannot reorder rows."""
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(non_float_key), [value for value in row if isinstance(value, float)]]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last and with timestamps in UTC."""
    rows = _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each key to its value, or tuple of values. Keys must be unique."""
    rows = collect_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, source: str | duckdb.DuckDBPyConnection
) -> None:
    """Assert that `df` has the same schema and rows as `sql` run in DuckDB on a directory or connection."""
    connection = connect_duckdb(source) if isinstance(source, str) else source
    relation = connection.sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, expected_types))

    actual = _to_sorted_tuples(df.toArrow())
    expected = _to_sorted_tuples(pa.table(relation))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if type(a) is type(b) is float
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert all(matches), f"{actual_row} != {expected_row}"


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
