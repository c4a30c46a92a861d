"""Helpers for building small test inputs and comparing results."""

import importlib
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from txnlens.operators.frames import create_local_df
from txnlens.plans.catalog import all_queries
from txnlens.sources.tables import SCHEMAS

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := vars(importlib.import_module(f"{query.__module__}_sql")).get(
            name.upper()
        )
    )
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    column_names = [column.split()[0] for column in ddl.split(", ")]
    return create_local_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], ddl
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of ``sql`` in DuckDB."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(t), str(t).lower()) for t in expected.types]
        assert df.dtypes == list(zip(expected.columns, types)), (
            df.dtypes,
            expected.columns,
            types,
        )
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-14) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list[tuple]:
    return [(0, 0) if v is None else (2, 0) if v != v else (1, v) for v in row]
