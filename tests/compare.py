"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

JSON_COLUMNS = ("info",)


def create_duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(
        result_df.toArrow(), create_duckdb_views(data_dir).sql(sql).to_arrow_table()
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a relative tolerance of 1e-9 for floats."""
    assert actual.column_names == expected.column_names
    actual = actual.cast(pa.schema([_strip_timezone(field) for field in actual.schema]))
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        _to_sorted_pandas(table, exact_cols + float_cols)
        for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual[exact_cols], expected[exact_cols], check_exact=True
    )
    for name in float_cols:
        actual_values, expected_values = (
            pdf[name].to_numpy(float, na_value=np.nan) for pdf in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-300, err_msg=name
        )


def _strip_timezone(field: pa.Field) -> pa.Field:
    return pa.field(
        field.name,
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
    )


def _to_sorted_pandas(table: pa.Table, sort_cols: list[str]) -> pd.DataFrame:
    pdf = table.sort_by([(name, "ascending") for name in sort_cols]).to_pandas(
        types_mapper=pd.ArrowDtype
    )
    for name in set(JSON_COLUMNS) & set(pdf.columns):
        pdf[name] = [None if pd.isna(text) else json.loads(text) for text in pdf[name]]
    return pdf
